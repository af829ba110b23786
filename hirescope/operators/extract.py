"""Fetched pages to vacancy records, topic messages and dead letters.

Listing pages give vacancy links; detail pages embed two JSON documents, a
schema.org JobPosting (``ld``) and the page state (``state``), which are
merged into the 25-field vacancy record by a fixed precedence. A page whose
documents have the wrong shape, or whose record fails validation, becomes a
dead letter and the rest of the run goes on.

Everything runs as Spark expressions over the page table except two small
Python helpers (visible text of the description, and re-serialising
embedded JSON so duplicate keys keep their last value). Anchors and scripts
are located with regular expressions that accept any attribute order and
either quote style; JSON is navigated as ``VariantType``.

Crawl link collection needs no per-crawl loop: the first sighting of each
link is a ``min(struct(page, position))`` aggregate, the stop page follows
from per-page counts of new links, and link order is a per-page offset plus
the rank inside the page, so no task ever holds a whole crawl's links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import json_values as J
from hirescope.functions.columns import encode_headers
from hirescope.functions.frames import evaluate_once
from hirescope.functions.page_text import embedded_documents, html_text

CARD_LINK_CLASS = "vacancy-card__title-link"
NEXT_PAGE_CLASS = "next_page"
VACANCY_PATH_PREFIX = "/vacancies/"
LD_SCRIPT_TYPE = "application/ld+json"
STATE_SCRIPT_TYPE = "application/json"
STATE_MARKER = "data-ssr-state"

COMMENT = r"(?s)<!--.*?-->"
# Attribute values in quotes may hold ">".
ANCHOR_TAG = r"""(?is)<a\b(?:"[^"]*+"|'[^']*+'|[^>"']++)*+>"""
# A comment is matched as a whole, so that scripts inside it don't count; its groups are empty.
SCRIPT_TAG = r"(?is)<!--.*?-->|<script\b([^>]*)>(.*?)</script\s*>"
SITE_ROOT = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)"
HOST_FIRST_LABEL = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#.:]+)"

STATE_SALARY_PERIOD = "MONTH"
SCHEMA_VERSION = "1"
CONTENT_TYPE = "application/json"
VACANCY_TOPIC = "lake.raw.vacancies"
ERROR_TOPIC = "lake.errors.vacancies"


# ------------------------------------------------------------- markup


def attr_value(tag: Column, name: str) -> Column:
    """Value of an attribute inside an opening tag ("" when absent), any quoting.

    Character references in the value are decoded for the ampersand, quotes
    and angle brackets, as an HTML parser would.
    """
    pattern = rf"(?is)\s{name}\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
    raw = F.concat(
        F.regexp_extract(tag, pattern, 1),
        F.regexp_extract(tag, pattern, 2),
        F.regexp_extract(tag, pattern, 3),
    )
    decoded = raw
    for entity, char in (("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        decoded = F.replace(decoded, F.lit(entity), F.lit(char))
    return F.when(raw.contains("&"), decoded).otherwise(raw)


def has_attr(tag: Column, name: str) -> Column:
    return tag.rlike(rf"(?is)\s{name}(\s*=|\s|/?>|$)")


def has_class(tag: Column, css_class: str) -> Column:
    return F.array_contains(F.split(F.trim(attr_value(tag, "class")), r"\s+"), css_class)


def site_root(url: Column) -> Column:
    return F.regexp_extract(url, SITE_ROOT, 1)


# ------------------------------------------------------------ listings


def listing_pages_with_links(listing_pages: DataFrame) -> DataFrame:
    """Per listing page: its vacancy links (absolute, first occurrence, in order) and next flag."""
    shown = F.regexp_replace("html", COMMENT, "")
    anchors = F.regexp_extract_all(shown, F.lit(ANCHOR_TAG), F.lit(0))
    cards = F.filter(
        anchors,
        lambda t: has_class(t, CARD_LINK_CLASS)
        & attr_value(t, "href").startswith(VACANCY_PATH_PREFIX),
    )
    root = site_root(F.col("url"))
    links = F.array_distinct(F.transform(cards, lambda t: F.concat(root, attr_value(t, "href"))))
    has_next = F.exists(anchors, lambda t: has_class(t, NEXT_PAGE_CLASS) & has_attr(t, "href"))
    return listing_pages.select(
        "crawl_id", "source", "page", links.alias("links"), has_next.alias("has_next")
    )


def listing_page_links(listing_pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, page, link) with its 1-based position and the page's next flag."""
    pages = listing_pages_with_links(listing_pages)
    return pages.select(
        "crawl_id", "page", F.posexplode("links").alias("pos", "url"), "has_next"
    ).select("crawl_id", "page", "url", (F.col("pos") + 1).alias("position"), "has_next")


def collect_listing_links(listing_pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Per crawl, unique links in first-seen order up to the page where paging stops.

    Paging from page 1 stops after the first page that adds no new link, after
    page ``max_pages`` (None or 0: no cap), after a page without a usable next
    link, or before a missing page number.
    """
    pages = listing_pages_with_links(listing_pages)
    links = pages.select(
        "crawl_id", "page", F.posexplode("links").alias("pos", "url")
    ).withColumn("position", F.col("pos") + 1)
    first_seen = links.groupBy("crawl_id", "url").agg(
        F.min(F.struct("page", "position")).alias("first")
    ).select("crawl_id", "url", F.col("first.page").alias("page"), F.col("first.position").alias("position"))
    new_per_page = first_seen.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("new_links"))

    page_keys = pages.select("crawl_id", "page")
    successors = page_keys.select("crawl_id", (F.col("page") - 1).alias("page")).withColumn(
        "has_successor", F.lit(True)
    )
    page_facts = (
        pages.select("crawl_id", "page", "has_next")
        .join(new_per_page, ["crawl_id", "page"], "left")
        .join(successors, ["crawl_id", "page"], "left")
    )
    cap = int(max_pages or 0)
    stops_here = (
        (F.coalesce(F.col("new_links"), F.lit(0)) == 0)
        | ~F.col("has_next")
        | F.col("has_successor").isNull()
    )
    if cap > 0:
        stops_here = stops_here | (F.col("page") >= F.lit(cap))
    # Page 1 must exist; the crawl stops at the first page meeting any stop rule.
    stops = page_facts.groupBy("crawl_id").agg(
        F.min(F.when(stops_here, F.col("page"))).alias("stop_page"),
        F.min("page").alias("first_page"),
    ).filter(F.col("first_page") == 1)

    kept = first_seen.join(stops, "crawl_id", "inner").filter(F.col("page") <= F.col("stop_page"))
    per_page = kept.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("kept"))
    offsets = per_page.withColumn(
        "offset",
        F.coalesce(
            F.sum("kept").over(
                Window.partitionBy("crawl_id")
                .orderBy("page")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("crawl_id", "page", "offset")
    in_page_rank = F.row_number().over(Window.partitionBy("crawl_id", "page").orderBy("position"))
    return (
        kept.withColumn("rank_in_page", in_page_rank)
        .join(offsets, ["crawl_id", "page"], "inner")
        .select(
            "crawl_id",
            "url",
            (F.col("offset") + F.col("rank_in_page")).cast("int").alias("link_order"),
            F.col("page").cast("int").alias("page"),
            F.col("stop_page").cast("int").alias("stop_page"),
        )
    )


# ------------------------------------------------------- detail pages


def script_texts(html: Column) -> tuple[Column, Column]:
    """Bodies of the first LD script and of the first page-state script (NULL if none)."""
    attrs = F.regexp_extract_all(html, F.lit(SCRIPT_TAG), 1)
    bodies = F.regexp_extract_all(html, F.lit(SCRIPT_TAG), 2)
    ld_pos = F.array_position(
        F.transform(attrs, lambda a: attr_value(a, "type") == LD_SCRIPT_TYPE), True
    )
    state_pos = F.array_position(
        F.transform(
            attrs,
            lambda a: (attr_value(a, "type") == STATE_SCRIPT_TYPE)
            & (attr_value(a, STATE_MARKER) == "true"),
        ),
        True,
    )
    ld = F.when(ld_pos > 0, F.element_at(bodies, ld_pos.cast("int")))
    state = F.when(state_pos > 0, F.element_at(bodies, state_pos.cast("int")))
    return ld, state


def page_documents(detail_pages: DataFrame) -> DataFrame:
    """Each page with its two embedded documents classified and parsed as variants."""
    ld_text, state_text = script_texts(F.col("html"))
    staged = detail_pages.select(
        "url", "fetched_at", embedded_documents(ld_text, state_text).alias("docs")
    )
    return evaluate_once(staged).select(
        "url",
        "fetched_at",
        F.col("docs.ld_kind").alias("ld_kind"),
        F.col("docs.state_kind").alias("state_kind"),
        F.try_parse_json(F.col("docs.ld_json")).alias("ld"),
        F.try_parse_json(F.col("docs.state_json")).alias("state"),
    )


def python_str(v: str) -> str:
    """SQL text of a scalar variant as Python's str() gives it for ids."""
    return (
        f"CASE WHEN {J.type_of(v)} = 'BOOLEAN' THEN "
        f"CASE WHEN {J.as_boolean(v)} THEN 'True' ELSE 'False' END "
        f"ELSE {J.as_string(v)} END"
    )


def embedded_json_documents(detail_pages: DataFrame) -> DataFrame:
    vid = J.field(J.field("state", "vacancy"), "id")
    return page_documents(detail_pages).selectExpr(
        "url",
        "fetched_at",
        "ld_kind",
        "state_kind",
        f"CASE WHEN state_kind = 'object' AND ({J.is_string(vid)} OR {J.is_number(vid)})"
        f" THEN {J.as_string(vid)} END AS state_vacancy_id",
    )


def _page_fields(docs: DataFrame) -> DataFrame:
    """Stage the variant sub-documents every rule reads, so each is extracted once."""
    located = docs.selectExpr(
        "*",
        f"{J.field('state', 'vacancy')} AS v_raw",
        f"{J.field('state', 'company')} AS c_raw",
        f"{J.field('ld', 'hiringOrganization')} AS ho",
        f"{J.field('ld', 'identifier')} AS ident",
        f"{J.field('ld', 'baseSalary')} AS bs",
        f"{J.field('ld', 'jobLocation')} AS job_location",
    ).selectExpr(
        "*",
        f"CASE WHEN {J.is_object('v_raw')} THEN v_raw END AS v",
        f"CASE WHEN {J.is_object('c_raw')} THEN c_raw END AS c",
    )
    return located.selectExpr(
        "*",
        f"{J.field('v', 'company')} AS v_company",
        f"{J.field('c', 'url')} AS c_url",
        f"{J.field('v', 'publishedDate')} AS pub",
        f"{J.field('v', 'salaryQualification')} AS sal_q",
        f"{J.field('v', 'salary')} AS v_salary",
        f"{J.field('v', 'divisions')} AS divisions",
        f"{J.field('v', 'skills')} AS v_skills",
        f"{J.field('bs', 'value')} AS bs_value",
    )


def _location_sql(place: str) -> str:
    """One place of jobLocation as text, or NULL: text address, joined address parts, or name."""
    address = J.field(place, "address")
    part_texts = []
    for key in ("addressLocality", "addressRegion", "addressCountry"):
        part = J.field(address, key)
        name = J.field(part, "name")
        part_texts.append(
            f"CASE WHEN {J.is_string(part)} THEN {J.as_string(part)}"
            f" WHEN {J.is_object(part)} AND {J.truthy(name)} THEN {J.as_string(name)} END"
        )
    name = J.field(place, "name")
    text = (
        f"CASE WHEN NOT {J.is_object(place)} THEN NULL"
        f" WHEN {J.is_string(address)} THEN {J.as_string(address)}"
        f" WHEN {J.is_object(address)} THEN concat_ws(', ', {', '.join(part_texts)})"
        f" WHEN {J.is_string(name)} THEN {J.as_string(name)} END"
    )
    return f"nullif({text}, '')"


def locations_sql(job_location: str) -> str:
    """Location strings of jobLocation, a list of places or one place; empties dropped."""
    places = (
        f"CASE WHEN {J.is_array(job_location)} THEN {J.as_array(job_location)}"
        f" ELSE array({job_location}) END"
    )
    return (
        f"coalesce(filter(transform({places}, p -> {_location_sql('p')}), s -> s IS NOT NULL),"
        " CAST(array() AS array<string>))"
    )


def _list_ok_sql(items: str) -> str:
    """A list that can be iterated for titles: missing, "", {}, or a list of objects."""
    listed = f"coalesce({J.is_array(items)} AND forall({J.as_array(items)}, i -> {J.is_object('i')}), false)"
    empty_text = f"({J.is_string(items)} AND {J.as_string(items)} = '')"
    empty_object = f"({J.is_object(items)} AND {J.object_size(items)} = 0)"
    return f"({items} IS NULL OR {listed} OR {empty_text} OR {empty_object})"


def _titles_sql(items: str) -> str:
    """Truthy ``title`` values of a list of objects, as variants."""
    listed = f"coalesce({J.as_array(items)}, CAST(array() AS array<variant>))"
    return f"filter(transform({listed}, i -> {J.field('i', 'title')}), t -> {J.truthy('t')})"


BOOL_TRUE = ("1", "on", "t", "true", "y", "yes")
BOOL_FALSE = ("0", "off", "f", "false", "n", "no")

ISO_DATE_VALUE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME_VALUE = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt _]([0-9]{2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?"
    "(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)
NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _ok(v: str, value: str) -> str:
    return f"({J.is_null_or_missing(v)} OR ({value}) IS NOT NULL)"


def _coerce_bool(v: str) -> tuple[str, str]:
    """(value, ok) for an optional boolean: JSON booleans, 0/1 and yes/no style text."""
    text = f"lower({J.as_string(v)})"
    value = (
        f"CASE WHEN {J.is_boolean(v)} THEN {J.as_boolean(v)}"
        f" WHEN {J.is_string(v)} AND {text} IN ({_sql_list(BOOL_TRUE)}) THEN true"
        f" WHEN {J.is_string(v)} AND {text} IN ({_sql_list(BOOL_FALSE)}) THEN false"
        f" WHEN {J.is_number(v)} AND {J.as_double(v)} = 1 THEN true"
        f" WHEN {J.is_number(v)} AND {J.as_double(v)} = 0 THEN false END"
    )
    return value, _ok(v, value)


def _coerce_int(v: str) -> tuple[str, str]:
    """(value, ok) for an optional integer: whole numbers, integer text, booleans."""
    num, text = J.as_double(v), f"trim({J.as_string(v)})"
    value = (
        f"CASE WHEN {J.is_number(v)} AND {num} = floor({num})"
        f" THEN try_variant_get({v}, '$', 'bigint')"
        f" WHEN {J.is_string(v)} AND {text} RLIKE '^[+-]?[0-9]+$' THEN try_cast({text} AS bigint)"
        f" WHEN {J.is_boolean(v)} THEN CAST({J.as_boolean(v)} AS bigint) END"
    )
    return value, _ok(v, value)


def _coerce_float(v: str) -> tuple[str, str]:
    text = f"trim({J.as_string(v)})"
    value = (
        f"CASE WHEN {J.is_number(v)} THEN {J.as_double(v)}"
        f" WHEN {J.is_string(v)} AND {text} RLIKE '{NUMBER_TEXT}' THEN try_cast({text} AS double)"
        f" WHEN {J.is_boolean(v)} THEN CAST({J.as_boolean(v)} AS double) END"
    )
    return value, _ok(v, value)


def _coerce_date(v: str) -> tuple[str, str]:
    """(ISO date text, ok): a date, or a date-time whose time of day is midnight."""
    text = J.as_string(v)
    midnight = (
        f"({text} RLIKE '{ISO_DATE_TIME_VALUE}' AND regexp_replace("
        f"regexp_extract({text}, '[Tt _]([0-9:.]+)', 1), '[0:.]', '') = '')"
    )
    candidate = (
        f"CASE WHEN {J.is_string(v)} AND {text} RLIKE '{ISO_DATE_VALUE}' THEN {text}"
        f" WHEN {J.is_string(v)} AND {midnight}"
        f" THEN regexp_extract({text}, '{ISO_DATE_TIME_VALUE}', 1) END"
    )
    value = f"CASE WHEN try_cast({candidate} AS date) IS NOT NULL THEN {candidate} END"
    return value, _ok(v, value)


def _coerce_datetime(v: str) -> tuple[str, str]:
    text = J.as_string(v)
    shaped = (
        f"({J.is_string(v)} AND ({text} RLIKE '{ISO_DATE_TIME_VALUE}'"
        f" OR {text} RLIKE '{ISO_DATE_VALUE}'))"
    )
    value = (
        f"CASE WHEN {shaped} AND try_cast(substring({text}, 1, 10) AS date) IS NOT NULL"
        f" THEN {text} END"
    )
    return value, _ok(v, value)


def _text(v: str) -> tuple[str, str]:
    return f"CASE WHEN {J.is_string(v)} THEN {J.as_string(v)} END", J.string_or_null_ok(v)


def _join_url_sql(root: str, href: str) -> str:
    """``href`` resolved against a site root (scheme://host)."""
    return (
        f"CASE WHEN {href} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {href}"
        f" WHEN startswith({href}, '//') THEN concat(regexp_extract({root}, '^([^:]+):', 1), ':', {href})"
        f" WHEN startswith({href}, '/') THEN concat({root}, {href})"
        f" ELSE concat({root}, '/', {href}) END"
    )


TEXT_FIELDS = (
    "published_title",
    "employment_type_schema",
    "employment",
    "employment_type_text",
    "job_location_type",
    "human_city_names",
    "short_geo",
    "qualification",
    "salary_qualification",
    "banner_description",
    "description_html",
    "salary_currency",
    "salary_formatted",
    "salary_period",
    "company_name",
    "company_site",
)


def _chosen_values(f: DataFrame) -> DataFrame:
    """Stage 2: pick each record field's source variant by the precedence rules."""
    c_name, site_href = J.field("c", "name"), J.field("c_url", "href")
    min_value = J.field("bs_value", "minValue")
    state_salary = J.truthy("v_salary")
    base_salary = f"(NOT {state_salary} AND {J.truthy('bs')})"
    picks = {
        "v_id": J.field("v", "id"),
        "id_fallback": J.field("ident", "value"),
        "has_c_name": J.truthy(c_name),
        "has_site_href": J.truthy(site_href),
        "company_name": f"CASE WHEN {J.truthy(c_name)} THEN {c_name} ELSE {J.field('ho', 'name')} END",
        "company_site": (
            f"CASE WHEN {J.truthy(site_href)} THEN {site_href} ELSE {J.field('ho', 'sameAs')} END"
        ),
        "href": J.field("c", "href"),
        "company_id": J.field("v_company", "id"),
        "title": J.first_truthy(J.field("v", "title"), J.field("ld", "title")),
        "description_html": J.first_truthy(J.field("v", "description"), J.field("ld", "description")),
        "date_posted": J.field("ld", "datePosted"),
        "valid_through": J.field("ld", "validThrough"),
        "published_at": J.field("pub", "date"),
        "published_title": J.field("pub", "title"),
        "employment_type_schema": J.field("ld", "employmentType"),
        "employment": J.field("v", "employment"),
        "employment_type_text": J.field("v", "employmentType"),
        "remote": J.field("v", "remoteWork"),
        "job_location_type": J.field("ld", "jobLocationType"),
        "human_city_names": J.field("v", "humanCityNames"),
        "short_geo": J.field("v", "shortGeo"),
        "qualification": J.field("v", "qualification"),
        "salary_qualification": J.field("sal_q", "title"),
        "banner_description": J.field("v", "bannerDescription"),
        "state_salary": state_salary,
        "base_salary": base_salary,
        "salary_from": (
            f"CASE WHEN {state_salary} THEN {J.field('v_salary', 'from')}"
            f" WHEN {base_salary} THEN CASE WHEN {J.truthy(min_value)} THEN {min_value}"
            f" ELSE {J.field('bs_value', 'value')} END END"
        ),
        "salary_to": (
            f"CASE WHEN {state_salary} THEN {J.field('v_salary', 'to')}"
            f" WHEN {base_salary} THEN {J.field('bs_value', 'maxValue')} END"
        ),
        "salary_currency": (
            f"CASE WHEN {state_salary} THEN {J.field('v_salary', 'currency')}"
            f" WHEN {base_salary} THEN {J.field('bs', 'currency')} END"
        ),
        "salary_formatted": f"CASE WHEN {state_salary} THEN {J.field('v_salary', 'formatted')} END",
        "salary_period": f"CASE WHEN {base_salary} THEN {J.field('bs_value', 'unitText')} END",
    }
    carried = [
        "url", "fetched_at", "ld_kind", "state_kind", "v_raw", "c_raw", "ho", "ident", "bs",
        "bs_value", "v_company", "c_url", "pub", "sal_q", "v_salary", "divisions", "v_skills",
        "job_location",
    ]
    return f.selectExpr(*carried, *[f"{expr} AS {name}" for name, expr in picks.items()])


SHAPE_FAILURES = (
    "ld_malformed",
    "state_malformed",
    "ld_not_object",
    "state_not_object",
    "state_vacancy_not_object",
    "state_company_not_object",
    "divisions_not_list",
    "skills_not_list",
    "identifier_not_object",
    "hiring_organization_not_object",
    "company_url_not_object",
    "vacancy_company_not_object",
    "published_date_not_object",
    "salary_qualification_not_object",
    "state_salary_not_object",
    "base_salary_not_object",
    "base_salary_value_not_object",
    "company_href_not_text",
)
VALIDATED_FIELDS = (
    "title",
    "company_id",
    "date_posted",
    "valid_through",
    "published_at",
    "remote",
    "salary_from",
    "salary_to",
    "specializations",
    "skills",
) + TEXT_FIELDS


def _coerced_values(chosen: DataFrame) -> DataFrame:
    """Stage 3: coerce each chosen variant to its record type and flag what fails."""
    root = f"regexp_extract(url, '{SITE_ROOT}', 1)"
    exprs = {
        "source": f"lower(regexp_extract(url, '{HOST_FIRST_LABEL}', 1))",
        "id_value": (
            f"CASE WHEN {J.truthy('v_id')} THEN {python_str('v_id')}"
            f" WHEN {J.truthy('id_fallback')} THEN {python_str('id_fallback')}"
            " ELSE regexp_extract(regexp_replace(url, '/+$', ''), '([^/]*)$', 1) END"
        ),
        "title_value": f"CASE WHEN {J.truthy('title')} THEN {J.as_string('title')} ELSE '' END",
        "title_ok": f"(NOT {J.truthy('title')} OR {J.is_string('title')})",
        "company_url_value": (
            f"CASE WHEN {J.truthy('href')} THEN {_join_url_sql(root, J.as_string('href'))} END"
        ),
        "state_period": f"CASE WHEN state_salary THEN '{STATE_SALARY_PERIOD}' END",
        "locations_value": locations_sql("job_location"),
        "specializations_value": f"transform({_titles_sql('divisions')}, t -> {J.as_string('t')})",
        "specializations_ok": f"forall({_titles_sql('divisions')}, t -> {J.is_string('t')})",
        "skills_value": f"transform({_titles_sql('v_skills')}, t -> {J.as_string('t')})",
        "skills_ok": f"forall({_titles_sql('v_skills')}, t -> {J.is_string('t')})",
    }
    for name, coerce in (
        ("company_id", _coerce_int),
        ("date_posted", _coerce_date),
        ("valid_through", _coerce_date),
        ("published_at", _coerce_datetime),
        ("remote", _coerce_bool),
        ("salary_from", _coerce_float),
        ("salary_to", _coerce_float),
    ):
        value, ok = coerce(name)
        exprs[f"{name}_value"], exprs[f"{name}_ok"] = value, ok
    for name in TEXT_FIELDS:
        value, ok = _text(name)
        exprs[f"{name}_value"], exprs[f"{name}_ok"] = value, ok
    shapes = {
        "ld_malformed": "ld_kind = 'malformed'",
        "state_malformed": "state_kind = 'malformed'",
        "ld_not_object": "ld_kind = 'other'",
        "state_not_object": "state_kind = 'other'",
        "state_vacancy_not_object": f"{J.is_present('v_raw')} AND NOT {J.is_object('v_raw')}",
        "state_company_not_object": f"{J.is_present('c_raw')} AND NOT {J.is_object('c_raw')}",
        "divisions_not_list": f"NOT {_list_ok_sql('divisions')}",
        "skills_not_list": f"NOT {_list_ok_sql('v_skills')}",
        "identifier_not_object": (
            f"NOT {J.truthy('v_id')} AND {J.is_present('ident')} AND NOT {J.is_object('ident')}"
        ),
        "hiring_organization_not_object": (
            f"(NOT has_c_name OR NOT has_site_href) AND {J.is_present('ho')}"
            f" AND NOT {J.is_object('ho')}"
        ),
        "company_url_not_object": f"{J.truthy('c_url')} AND NOT {J.is_object('c_url')}",
        "vacancy_company_not_object": f"{J.truthy('v_company')} AND NOT {J.is_object('v_company')}",
        "published_date_not_object": f"{J.truthy('pub')} AND NOT {J.is_object('pub')}",
        "salary_qualification_not_object": f"{J.truthy('sal_q')} AND NOT {J.is_object('sal_q')}",
        "state_salary_not_object": f"state_salary AND NOT {J.is_object('v_salary')}",
        "base_salary_not_object": f"base_salary AND NOT {J.is_object('bs')}",
        "base_salary_value_not_object": (
            f"base_salary AND {J.is_present('bs_value')} AND NOT {J.is_object('bs_value')}"
        ),
        "company_href_not_text": f"{J.truthy('href')} AND NOT {J.is_string('href')}",
    }
    exprs.update({name: f"coalesce({cond}, false)" for name, cond in shapes.items()})
    return chosen.selectExpr("url", "fetched_at", *[f"{e} AS {n}" for n, e in exprs.items()])


_RECORD_SQL = """named_struct(
    'source', source, 'id', id_value, 'url', url, 'title', title_value,
    'company', named_struct('id', company_id_value, 'name', company_name_value,
                            'url', company_url_value, 'site', company_site_value),
    'date_posted', date_posted_value, 'published_at', published_at_value,
    'published_title', published_title_value, 'valid_through', valid_through_value,
    'employment_type_schema', employment_type_schema_value, 'employment', employment_value,
    'employment_type_text', employment_type_text_value, 'remote', remote_value,
    'job_location_type', job_location_type_value, 'locations', locations_value,
    'human_city_names', human_city_names_value, 'short_geo', short_geo_value,
    'qualification', qualification_value, 'salary_qualification', salary_qualification_value,
    'specializations', specializations_value, 'skills', skills_value,
    'salary', named_struct('salary_from', salary_from_value, 'salary_to', salary_to_value,
                           'currency', salary_currency_value,
                           'formatted', salary_formatted_value,
                           'period', coalesce(state_period, salary_period_value)),
    'description_html', description_html_value,
    'description_text', CAST(NULL AS STRING),
    'banner_description', banner_description_value)"""


def assemble_records(detail_pages: DataFrame) -> DataFrame:
    """Each page's record, the failures found on it, and the page identity.

    Columns: url, fetched_at, source (board of the URL), record (the 25-field
    struct) and errors (failure codes in a fixed order; empty for a good page).
    The steps are separate projections so each derived value is computed once.
    """
    fields = evaluate_once(_page_fields(page_documents(detail_pages)))
    coerced = evaluate_once(_coerced_values(evaluate_once(_chosen_values(fields))))
    checks = [f"CASE WHEN {code} THEN '{code}' END" for code in SHAPE_FAILURES] + [
        f"CASE WHEN NOT coalesce({name}_ok, false) THEN 'invalid_{name}' END"
        for name in VALIDATED_FIELDS
    ]
    errors = f"filter(array({', '.join(checks)}), e -> e IS NOT NULL)"
    staged = evaluate_once(
        coerced.selectExpr(
            "url", "fetched_at", "source", f"{_RECORD_SQL} AS record", f"{errors} AS errors"
        )
    )
    # The description text needs the HTML tokenizer; run it only on good pages.
    good = F.size("errors") == 0
    return staged.withColumn(
        "record",
        F.col("record").withField(
            "description_text",
            F.when(good, html_text(F.col("record.description_html"))),
        ),
    )


def vacancy_records_from_pages(detail_pages: DataFrame) -> DataFrame:
    """The assembled record of every page that passes validation, flattened."""
    records = assemble_records(detail_pages).filter(F.size("errors") == 0)
    return records.select("fetched_at", "record.*")


def validate_vacancy_records(detail_pages: DataFrame) -> DataFrame:
    """Per page: whether its record is valid and the failures found."""
    return assemble_records(detail_pages).select(
        "url",
        "fetched_at",
        F.col("record.id").alias("vacancy_id"),
        (F.size("errors") == 0).alias("is_valid"),
        F.col("errors"),
    )


def extraction_dead_letters(detail_pages: DataFrame) -> DataFrame:
    """One dead letter per failing page: stage, board, url, no vacancy id, first failure."""
    failed = assemble_records(detail_pages).filter(F.size("errors") > 0)
    return failed.select(
        F.lit("parse").alias("stage"),
        "source",
        "url",
        F.lit(None).cast("string").alias("vacancy_id"),
        F.element_at("errors", 1).alias("error"),
    )


def _good_records(detail_pages: DataFrame) -> DataFrame:
    return assemble_records(detail_pages).filter(F.size("errors") == 0)


def description_text(detail_pages: DataFrame) -> DataFrame:
    return _good_records(detail_pages).select(
        "url",
        "fetched_at",
        F.nullif(F.col("record.description_html"), F.lit("")).alias("description_html"),
        F.col("record.description_text").alias("description_text"),
    )


def page_locations(detail_pages: DataFrame) -> DataFrame:
    return _good_records(detail_pages).select(
        "url", "fetched_at", F.col("record.locations").alias("locations")
    )


def page_salary(detail_pages: DataFrame) -> DataFrame:
    return _good_records(detail_pages).select(
        "url",
        "fetched_at",
        F.col("record.salary.salary_from").alias("salary_from"),
        F.col("record.salary.salary_to").alias("salary_to"),
        F.col("record.salary.currency").alias("currency"),
        F.col("record.salary.formatted").alias("formatted"),
        F.col("record.salary.period").alias("period"),
    )


def extraction_run_counts(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """One row of run counters: links collected, pages parsed, records published, pages failed."""
    links = collect_listing_links(listing_pages).select(
        F.lit(1).alias("links"), F.lit(0).alias("parsed"), F.lit(0).alias("failed")
    )
    pages = assemble_records(detail_pages).select(
        F.lit(0).alias("links"),
        (F.size("errors") == 0).cast("int").alias("parsed"),
        (F.size("errors") > 0).cast("int").alias("failed"),
    )
    totals = links.unionByName(pages).agg(
        F.sum("links").cast("bigint").alias("links"),
        F.sum("parsed").cast("bigint").alias("parsed"),
        F.sum("failed").cast("bigint").alias("failed"),
    )
    return totals.select(
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("parsed", F.lit(0)).alias("parsed"),
        F.coalesce("parsed", F.lit(0)).alias("published"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
    )


# ------------------------------------------------------------- messages


RECORD_FIELDS = (
    "source",
    "id",
    "url",
    "title",
    "company",
    "date_posted",
    "published_at",
    "published_title",
    "valid_through",
    "employment_type_schema",
    "employment",
    "employment_type_text",
    "remote",
    "job_location_type",
    "locations",
    "human_city_names",
    "short_geo",
    "qualification",
    "salary_qualification",
    "specializations",
    "skills",
    "salary",
    "description_html",
    "description_text",
    "banner_description",
)


def message_headers(source: Column) -> Column:
    """The three standard headers: source, schema version, content type (UTF-8 bytes)."""
    return encode_headers(
        [
            ("source", source),
            ("schema_version", F.lit(SCHEMA_VERSION)),
            ("content_type", F.lit(CONTENT_TYPE)),
        ]
    )


def encode_vacancy_messages(records: DataFrame, topic: str = VACANCY_TOPIC) -> DataFrame:
    """Topic messages for vacancy records: id key, JSON value with nulls kept, three headers."""
    value = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return records.select(
        F.col("id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        message_headers(F.col("source")).alias("headers"),
    )


def encode_dead_letter_messages(dead_letters: DataFrame, topic: str = ERROR_TOPIC) -> DataFrame:
    """Error-topic messages: no key, JSON value, the three standard headers.

    ``vacancy_id`` is part of the value only for the publish stage.
    """
    value = F.when(
        F.col("stage") == "publish",
        F.to_json(F.struct("stage", "source", "url", "error", "vacancy_id")),
    ).otherwise(F.to_json(F.struct("stage", "source", "url", "error")))
    return dead_letters.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        message_headers(F.col("source")).alias("headers"),
    )
