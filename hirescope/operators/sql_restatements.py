"""Independent DuckDB statements of what the silver tables and gold marts contain.

They restate the rules from scratch in SQL over the input tables (registered
as views under their names) so tests can compare the Spark jobs with them.
Medians use ``quantile_disc`` (the exact lower median), which the Spark
sketch matches on groups of the sizes tested. Run with ``SET TimeZone='UTC'``.
"""

from __future__ import annotations

# Messages with a parse verdict and the fields the silver rules need. A
# payload is corrupt when it is not a JSON object or a typed field holds an
# incompatible value; NULL and blank payloads are not corrupt.
_PARSED = r"""
raw AS (
    SELECT *,
           payload IS NULL OR regexp_full_match(payload, '[ \t\n\r]*') AS blank
    FROM vacancy_log
),
typed AS (
    SELECT *,
           CASE WHEN NOT blank AND json_valid(payload) THEN payload::JSON END AS js
    FROM raw
),
checked AS (
    SELECT *,
           NOT blank AND (
               js IS NULL
               OR json_type(js) <> 'OBJECT'
               OR coalesce(json_type(js, '$.remote') NOT IN ('BOOLEAN', 'NULL'), false)
               OR coalesce(json_type(js, '$.company') NOT IN ('OBJECT', 'NULL'), false)
               OR coalesce(json_type(js, '$.company.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
               OR coalesce(json_type(js, '$.salary') NOT IN ('OBJECT', 'NULL'), false)
               OR coalesce(json_type(js, '$.salary.salary_from')
                           NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
               OR coalesce(json_type(js, '$.salary.salary_to')
                           NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
               OR coalesce(json_type(js, '$.skills') NOT IN ('ARRAY', 'NULL'), false)
               OR coalesce(json_type(js, '$.specializations') NOT IN ('ARRAY', 'NULL'), false)
               OR coalesce(json_type(js, '$.locations') NOT IN ('ARRAY', 'NULL'), false)
           ) AS is_corrupt
    FROM typed
),
cleaned AS (
    SELECT *,
           lower(nullif(trim(regexp_replace(json_extract_string(js, '$.source'),
                 '[ \t\n\r\f\v]+', ' ', 'g'), ' '), '')) AS source,
           nullif(trim(regexp_replace(json_extract_string(js, '$.id'),
                 '[ \t\n\r\f\v]+', ' ', 'g'), ' '), '') AS vacancy_id
    FROM checked
)
"""

_CLEAN = "nullif(trim(regexp_replace({x}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' '), '')"


def _clean(path: str) -> str:
    return _CLEAN.format(x=f"json_extract_string(js, '$.{path}')")


def _iso_date(path: str) -> str:
    text = _clean(path)
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}.*)?') "
        f"THEN try_cast(substr({text}, 1, 10) AS DATE) END"
    )


_TEXT_FIELDS = (
    "url",
    "title",
    "published_title",
    "employment_type_schema",
    "employment",
    "employment_type_text",
    "job_location_type",
    "human_city_names",
    "short_geo",
    "qualification",
    "salary_qualification",
    "description_html",
    "description_text",
    "banner_description",
)

_COMPANY_IDENTITY = (
    "coalesce(CAST(json_extract(js, '$.company.id')::BIGINT AS VARCHAR), "
    f"lower({_clean('company.name')}), lower({_clean('company.url')}), "
    f"lower({_clean('company.site')}))"
)

# Current version per (source, vacancy_id), cleaned and keyed.
_CURRENT = (
    r"""
valid AS (
    SELECT * FROM cleaned WHERE NOT is_corrupt AND source IS NOT NULL AND vacancy_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, vacancy_id
        ORDER BY kafka_timestamp DESC NULLS LAST, ingested_at DESC NULLS LAST,
                 kafka_offset DESC NULLS LAST, kafka_partition DESC NULLS LAST) AS rn
    FROM valid
),
current_rows AS (SELECT * FROM ranked WHERE rn = 1),
vacancies AS (
    SELECT sha256(source || '||' || vacancy_id) AS vacancy_uid,
           source, vacancy_id,
"""
    + ",\n".join(f"           {_clean(f)} AS {f}" for f in _TEXT_FIELDS)
    + f""",
           CASE WHEN {_COMPANY_IDENTITY} IS NOT NULL
                THEN sha256(source || '||' || {_COMPANY_IDENTITY}) END AS company_key,
           {_iso_date('date_posted')} AS date_posted,
           CASE WHEN regexp_full_match({_clean('published_at')},
                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}.*')
                THEN try_cast({_clean('published_at')} AS TIMESTAMPTZ) END AS published_at,
           {_iso_date('valid_through')} AS valid_through,
           CAST(json_extract(js, '$.remote') AS BOOLEAN) AS remote,
           CAST(json_extract(js, '$.salary.salary_from') AS DOUBLE) AS salary_from,
           CAST(json_extract(js, '$.salary.salary_to') AS DOUBLE) AS salary_to,
           {_clean('salary.currency')} AS salary_currency,
           {_clean('salary.formatted')} AS salary_formatted,
           {_clean('salary.period')} AS salary_period,
           event_key AS bronze_event_key,
           kafka_topic AS bronze_kafka_topic,
           kafka_partition AS bronze_kafka_partition,
           kafka_offset AS bronze_kafka_offset,
           kafka_timestamp AS bronze_kafka_timestamp,
           ingested_at AS bronze_ingested_at,
           js
    FROM current_rows
),
gold_vacancies AS (
    SELECT *,
           coalesce(date_posted, CAST(published_at AS DATE), CAST(bronze_ingested_at AS DATE))
               AS vacancy_date,
           CASE WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL
                THEN (salary_from + salary_to) / 2 ELSE coalesce(salary_from, salary_to) END
               AS salary_midpoint
    FROM vacancies
)
"""
)


def _items(array: str, key: str, position: str, name: str) -> str:
    return f"""
{array}_raw AS (
    SELECT v.vacancy_uid, v.source, v.vacancy_id,
           CAST(u.pos AS INTEGER) - 1 AS {position},
           {_CLEAN.format(x="u.item")} AS {name}
    FROM gold_vacancies v,
         unnest(CAST(json_extract(v.js, '$.{array}') AS VARCHAR[])) WITH ORDINALITY AS u(item, pos)
),
{array}_kept AS (
    SELECT vacancy_uid, source, vacancy_id, sha256(lower({name})) AS {key},
           lower({name}) AS normalized_name, {name}, {position},
           row_number() OVER (PARTITION BY vacancy_uid, lower({name}) ORDER BY {position}) AS rn
    FROM {array}_raw WHERE {name} IS NOT NULL
),
{array}_bridge AS (
    SELECT vacancy_uid, source, vacancy_id, {key}, {position}, normalized_name, {name}
    FROM {array}_kept WHERE rn = 1
),
{array}_dimension AS (
    SELECT {key}, normalized_name, min({name}) AS name FROM {array}_bridge GROUP BY ALL
)
"""


_BASE = "WITH " + _PARSED.strip() + ",\n" + _CURRENT.strip()

SILVER_VACANCY_KEYS_SQL = (
    _BASE
    + """
SELECT vacancy_uid, source, vacancy_id, url, title, company_key, date_posted, published_at,
       published_title, valid_through, employment_type_schema, employment,
       employment_type_text, remote, job_location_type, human_city_names, short_geo,
       qualification, salary_qualification, salary_from, salary_to, salary_currency,
       salary_formatted, salary_period, description_html, description_text,
       banner_description, bronze_event_key, bronze_kafka_topic, bronze_kafka_partition,
       bronze_kafka_offset, bronze_kafka_timestamp, bronze_ingested_at
FROM vacancies
"""
)

REJECTED_REASONS_SQL = (
    "WITH "
    + _PARSED.strip()
    + """
SELECT event_key AS bronze_event_key, kafka_topic AS bronze_kafka_topic,
       kafka_partition AS bronze_kafka_partition, kafka_offset AS bronze_kafka_offset,
       kafka_timestamp AS bronze_kafka_timestamp, ingested_at AS bronze_ingested_at,
       CASE WHEN is_corrupt THEN 'invalid_json'
            WHEN source IS NULL THEN 'missing_source'
            ELSE 'missing_vacancy_id' END AS reject_reason,
       CASE WHEN is_corrupt THEN payload END AS corrupt_record,
       payload AS bronze_payload
FROM cleaned
WHERE is_corrupt OR source IS NULL OR vacancy_id IS NULL
"""
)

SKILL_DIMENSION_SQL = (
    _BASE
    + ","
    + _items("skills", "skill_key", "skill_position", "skill_name").strip()
    + """
SELECT skill_key, normalized_name, name FROM skills_dimension
"""
)

VACANCY_SKILLS_SQL = (
    _BASE
    + ","
    + _items("skills", "skill_key", "skill_position", "skill_name").strip()
    + """
SELECT vacancy_uid, source, vacancy_id, skill_key, skill_position FROM skills_bridge
"""
)

VACANCY_OVERVIEW_DAILY_SQL = (
    _BASE
    + """
SELECT vacancy_date, source,
       count(*) AS vacancies_count,
       count(DISTINCT company_key) AS companies_count,
       CAST(sum(CASE WHEN remote THEN 1 ELSE 0 END) AS BIGINT) AS remote_count,
       sum(CASE WHEN remote THEN 1 ELSE 0 END) / count(*) AS remote_share,
       count(salary_midpoint) AS salary_count,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median,
       min(salary_midpoint) AS salary_min,
       max(salary_midpoint) AS salary_max
FROM gold_vacancies
GROUP BY vacancy_date, source
"""
)

SKILL_DEMAND_SQL = (
    _BASE
    + ","
    + _items("skills", "skill_key", "skill_position", "skill_name").strip()
    + """,
totals AS (SELECT source, count(*) AS source_vacancies_count FROM gold_vacancies GROUP BY source)
SELECT v.source, b.skill_key, d.name AS skill_name, d.normalized_name,
       count(*) AS vacancies_count,
       t.source_vacancies_count,
       count(*) / t.source_vacancies_count AS demand_share,
       count(DISTINCT v.company_key) AS companies_count,
       CAST(sum(CASE WHEN v.remote THEN 1 ELSE 0 END) AS BIGINT) AS remote_count,
       sum(CASE WHEN v.remote THEN 1 ELSE 0 END) / count(*) AS remote_share,
       count(v.salary_midpoint) AS salary_count,
       avg(v.salary_midpoint) AS salary_avg,
       quantile_disc(v.salary_midpoint, 0.5) AS salary_median,
       min(v.vacancy_date) AS first_seen_date,
       max(v.vacancy_date) AS last_seen_date
FROM skills_bridge b
JOIN gold_vacancies v USING (vacancy_uid)
JOIN skills_dimension d USING (skill_key)
JOIN totals t ON t.source = v.source
GROUP BY v.source, b.skill_key, d.name, d.normalized_name, t.source_vacancies_count
"""
)

SALARY_DISTRIBUTION_SQL = (
    _BASE
    + """,
salaried AS (
    SELECT *, CASE
        WHEN salary_midpoint >= 400000 THEN '400k+'
        WHEN salary_midpoint >= 300000 THEN '300k-400k'
        WHEN salary_midpoint >= 250000 THEN '250k-300k'
        WHEN salary_midpoint >= 200000 THEN '200k-250k'
        WHEN salary_midpoint >= 150000 THEN '150k-200k'
        WHEN salary_midpoint >= 100000 THEN '100k-150k'
        WHEN salary_midpoint >= 50000 THEN '50k-100k'
        ELSE '<50k' END AS salary_bucket
    FROM gold_vacancies
    WHERE salary_from IS NOT NULL OR salary_to IS NOT NULL
)
SELECT source, salary_currency, salary_period, {qual} AS qualification,
       {emp} AS employment, remote, salary_bucket,
       count(*) AS vacancies_count,
       min(salary_midpoint) AS salary_min, max(salary_midpoint) AS salary_max,
       avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median
FROM salaried
GROUP BY ALL
""".format(qual="qualification", emp="employment")
)


# Serving statements over the marts above. Windowed ones hold the token
# ``$AS_OF`` for the reporting date; bind it with ``at_report_date``.
AS_OF_TOKEN = "$AS_OF"


def at_report_date(sql: str, as_of: str) -> str:
    """A windowed statement with its reporting date (ISO text) filled in."""
    return sql.replace(AS_OF_TOKEN, as_of)
def _over(mart_sql: str, name: str) -> str:
    """Wrap a mart statement as a named CTE for a serving statement on top."""
    return f"WITH {name} AS ({mart_sql})\n"


SOURCE_LIST_SQL = (
    _over(VACANCY_OVERVIEW_DAILY_SQL, "daily")
    + """SELECT DISTINCT source FROM daily
WHERE source IS NOT NULL AND source <> '' ORDER BY source"""
)

DAILY_TREND_SQL_TEMPLATE = (
    _over(VACANCY_OVERVIEW_DAILY_SQL, "daily")
    + """SELECT vacancy_date, source, vacancies_count, companies_count, remote_count,
       remote_share, salary_count, salary_avg, salary_median
FROM daily WHERE vacancy_date >= DATE '$AS_OF' - INTERVAL 30 DAY
ORDER BY vacancy_date, source"""
)

MARKET_OVERVIEW_SQL_TEMPLATE = (
    _over(VACANCY_OVERVIEW_DAILY_SQL, "daily")
    + """SELECT vacancy_date, source, vacancies_count, companies_count, remote_count,
       remote_share, salary_count, salary_avg, salary_median, salary_min, salary_max
FROM daily WHERE vacancy_date >= DATE '$AS_OF' - INTERVAL 30 DAY
ORDER BY vacancy_date DESC, vacancies_count DESC, source"""
)

TOP_SKILLS_SQL = (
    _over(SKILL_DEMAND_SQL, "demand")
    + """SELECT source, skill_name, vacancies_count, demand_share, companies_count,
       remote_count, remote_share, salary_count, salary_avg, salary_median,
       first_seen_date, last_seen_date
FROM demand
ORDER BY vacancies_count DESC, demand_share DESC, source, skill_name
LIMIT 10"""
)

TOP_SKILLS_ACROSS_SOURCES_SQL = (
    _over(SKILL_DEMAND_SQL, "demand")
    + """SELECT skill_name AS name,
       CAST(sum(vacancies_count) AS BIGINT) AS vacancies_count,
       CAST(sum(companies_count) AS BIGINT) AS companies_count,
       CASE WHEN sum(vacancies_count) > 0
            THEN sum(remote_count) / sum(vacancies_count) END AS remote_share,
       CAST(sum(salary_count) AS BIGINT) AS salary_count,
       avg(salary_avg) AS salary_avg,
       max(last_seen_date) AS last_seen_date
FROM demand WHERE skill_name IS NOT NULL
GROUP BY skill_name
ORDER BY vacancies_count DESC, name
LIMIT 10"""
)

SALARY_HISTOGRAM_SQL = (
    _over(SALARY_DISTRIBUTION_SQL, "dist")
    + """SELECT * FROM (
    SELECT salary_bucket, coalesce(salary_currency, 'unknown') AS salary_currency,
           coalesce(salary_period, 'unknown') AS salary_period,
           CAST(sum(vacancies_count) AS BIGINT) AS vacancies_count,
           min(salary_min) AS salary_min, max(salary_max) AS salary_max,
           avg(salary_avg) AS salary_avg, avg(salary_median) AS salary_median
    FROM dist WHERE salary_bucket IS NOT NULL
    GROUP BY 1, 2, 3
) AS histogram
ORDER BY CASE salary_bucket WHEN '<50k' THEN 1 WHEN '50k-100k' THEN 2
         WHEN '100k-150k' THEN 3 WHEN '150k-200k' THEN 4 WHEN '200k-250k' THEN 5
         WHEN '250k-300k' THEN 6 WHEN '300k-400k' THEN 7 WHEN '400k+' THEN 8 ELSE 99 END,
         vacancies_count DESC, salary_currency, salary_period"""
)

DECODED_ENVELOPE_SQL = """SELECT topic AS kafka_topic, "partition" AS kafka_partition,
       "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
       timestampType AS kafka_timestamp_type,
       decode(key) AS event_key, decode(value) AS payload,
       CASE WHEN headers IS NOT NULL THEN
           list_transform(headers, lambda h: {'key': h.key, 'value': decode(h.value)}) END AS headers
FROM topic_backlog"""

_ALL_ITEMS = ",".join(
    _items(*spec).strip()
    for spec in (
        ("skills", "skill_key", "skill_position", "skill_name"),
        ("specializations", "specialization_key", "specialization_position", "specialization_name"),
        ("locations", "location_key", "location_position", "location_name"),
    )
)

_COMPANIES = f"""
company_versions AS (
    SELECT company_key, source,
           CAST(json_extract(js, '$.company.id') AS BIGINT) AS source_company_id,
           {_clean('company.name')} AS name, {_clean('company.url')} AS url,
           {_clean('company.site')} AS site, bronze_ingested_at AS last_seen_at,
           row_number() OVER (
               PARTITION BY company_key
               ORDER BY bronze_kafka_timestamp DESC NULLS LAST, bronze_ingested_at DESC NULLS LAST,
                        bronze_kafka_offset DESC NULLS LAST, bronze_kafka_partition DESC NULLS LAST
           ) AS rn
    FROM vacancies WHERE company_key IS NOT NULL
),
companies AS (
    SELECT company_key, source, source_company_id, name, url, site, last_seen_at
    FROM company_versions WHERE rn = 1
)
"""

SILVER_COMPANIES_SQL = (
    _BASE + "," + _COMPANIES.strip() + "\nSELECT * FROM companies"
)

COMPANY_DEMAND_SQL = (
    _BASE
    + ","
    + _COMPANIES.strip()
    + ","
    + _ALL_ITEMS
    + """,
metrics AS (
    SELECT source, company_key, count(*) AS vacancies_count,
           CAST(sum(CASE WHEN remote THEN 1 ELSE 0 END) AS BIGINT) AS remote_count,
           count(salary_midpoint) AS salary_count, avg(salary_midpoint) AS salary_avg,
           quantile_disc(salary_midpoint, 0.5) AS salary_median,
           min(vacancy_date) AS first_seen_date, max(vacancy_date) AS last_seen_date
    FROM gold_vacancies GROUP BY source, company_key
),
breadth AS (
    SELECT v.source, v.company_key,
           count(DISTINCT s.skill_key) AS skills_count
    FROM gold_vacancies v JOIN skills_bridge s USING (vacancy_uid)
    WHERE v.company_key IS NOT NULL GROUP BY ALL
),
spec_breadth AS (
    SELECT v.source, v.company_key,
           count(DISTINCT s.specialization_key) AS specializations_count
    FROM gold_vacancies v JOIN specializations_bridge s USING (vacancy_uid)
    WHERE v.company_key IS NOT NULL GROUP BY ALL
),
loc_breadth AS (
    SELECT v.source, v.company_key, count(DISTINCT s.location_key) AS locations_count
    FROM gold_vacancies v JOIN locations_bridge s USING (vacancy_uid)
    WHERE v.company_key IS NOT NULL GROUP BY ALL
)
SELECT m.source, m.company_key, c.name AS company_name, c.url AS company_url,
       c.site AS company_site, m.vacancies_count, m.remote_count,
       m.remote_count / m.vacancies_count AS remote_share,
       m.salary_count, m.salary_avg, m.salary_median, m.first_seen_date, m.last_seen_date,
       coalesce(b.skills_count, 0) AS skills_count,
       coalesce(sb.specializations_count, 0) AS specializations_count,
       coalesce(lb.locations_count, 0) AS locations_count
FROM metrics m
LEFT JOIN companies c ON c.company_key = m.company_key
LEFT JOIN breadth b ON b.source = m.source AND b.company_key = m.company_key
LEFT JOIN spec_breadth sb ON sb.source = m.source AND sb.company_key = m.company_key
LEFT JOIN loc_breadth lb ON lb.source = m.source AND lb.company_key = m.company_key
"""
)

_ENRICHED = """
arrays AS (
    SELECT v.vacancy_uid,
           coalesce((SELECT list(d.name ORDER BY b.skill_position) FROM skills_bridge b
                     JOIN skills_dimension d USING (skill_key)
                     WHERE b.vacancy_uid = v.vacancy_uid), []) AS skills,
           coalesce((SELECT list(d.name ORDER BY b.specialization_position)
                     FROM specializations_bridge b
                     JOIN specializations_dimension d USING (specialization_key)
                     WHERE b.vacancy_uid = v.vacancy_uid), []) AS specializations,
           coalesce((SELECT list(d.name ORDER BY b.location_position) FROM locations_bridge b
                     JOIN locations_dimension d USING (location_key)
                     WHERE b.vacancy_uid = v.vacancy_uid), []) AS locations
    FROM gold_vacancies v
),
enriched AS (
    SELECT v.vacancy_uid, v.source, v.vacancy_id, v.url, v.title, v.company_key,
           c.name AS company_name, c.url AS company_url, c.site AS company_site,
           v.vacancy_date, v.published_at, v.valid_through, v.employment,
           v.employment_type_text, v.remote, v.job_location_type, v.qualification,
           v.salary_qualification, v.salary_from, v.salary_to, v.salary_midpoint,
           v.salary_currency, v.salary_period, a.skills, a.specializations, a.locations,
           v.human_city_names, v.short_geo, v.description_text,
           lower(concat_ws(' ', v.title, c.name, v.qualification, v.employment,
                 v.employment_type_text, v.human_city_names, v.short_geo,
                 nullif(array_to_string(a.skills, ' '), ''),
                 nullif(array_to_string(a.specializations, ' '), ''),
                 nullif(array_to_string(a.locations, ' '), ''),
                 v.description_text, v.banner_description)) AS search_text
    FROM gold_vacancies v
    JOIN arrays a USING (vacancy_uid)
    LEFT JOIN companies c ON c.company_key = v.company_key
    WHERE v.company_key IS NOT NULL
)
"""

_ENRICHED_BASE = _BASE + "," + _COMPANIES.strip() + "," + _ALL_ITEMS + "," + _ENRICHED.strip()

VACANCIES_ENRICHED_SQL = _ENRICHED_BASE + "\nSELECT * FROM enriched"

HEADLINE_METRICS_SQL_TEMPLATE = (
    _ENRICHED_BASE
    + """
SELECT count(*) AS vacancies_count, count(DISTINCT company_key) AS companies_count,
       CAST(sum(CASE WHEN remote THEN 1 ELSE 0 END) AS BIGINT) AS remote_count,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN remote THEN 1 ELSE 0 END) / count(*) END
           AS remote_share,
       count(salary_midpoint) AS salary_count, avg(salary_midpoint) AS salary_avg,
       quantile_disc(salary_midpoint, 0.5) AS salary_median,
       min(vacancy_date) AS first_seen_date, max(vacancy_date) AS last_seen_date
FROM enriched WHERE vacancy_date >= DATE '$AS_OF' - INTERVAL 30 DAY
"""
)

RECENT_VACANCIES_SQL_TEMPLATE = (
    _ENRICHED_BASE
    + """
SELECT vacancy_date, source, title, company_name, remote, salary_from, salary_to,
       salary_currency, salary_period, array_to_string(skills, ', ') AS skills,
       array_to_string(specializations, ', ') AS specializations,
       coalesce(human_city_names, short_geo, '') AS location, url
FROM enriched WHERE vacancy_date >= DATE '$AS_OF' - INTERVAL 30 DAY
ORDER BY vacancy_date DESC, published_at DESC NULLS LAST, vacancy_uid
LIMIT 10
"""
)

TOP_COMPANIES_ACROSS_SOURCES_SQL = (
    _over(COMPANY_DEMAND_SQL, "demand")
    + """SELECT company_name, min(company_url) AS company_url,
       CAST(sum(vacancies_count) AS BIGINT) AS vacancies_count,
       CAST(sum(remote_count) AS BIGINT) AS remote_count,
       CASE WHEN sum(vacancies_count) > 0
            THEN sum(remote_count) / sum(vacancies_count) END AS remote_share,
       CAST(sum(salary_count) AS BIGINT) AS salary_count,
       avg(salary_avg) AS salary_avg, max(last_seen_date) AS last_seen_date
FROM demand WHERE company_name IS NOT NULL
GROUP BY company_name
ORDER BY vacancies_count DESC, company_name
LIMIT 10"""
)

SALARY_BY_SKILL_SQL = (
    _BASE
    + ","
    + _items("skills", "skill_key", "skill_position", "skill_name").strip()
    + """
SELECT v.source, d.name AS skill_name, v.salary_currency, v.salary_period,
       count(*) AS vacancies_count, min(v.salary_midpoint) AS salary_min,
       max(v.salary_midpoint) AS salary_max, avg(v.salary_midpoint) AS salary_avg,
       quantile_disc(v.salary_midpoint, 0.5) AS salary_median
FROM skills_bridge b
JOIN gold_vacancies v USING (vacancy_uid)
JOIN skills_dimension d USING (skill_key)
WHERE v.salary_midpoint IS NOT NULL
GROUP BY v.source, b.skill_key, d.name, v.salary_currency, v.salary_period
"""
)
