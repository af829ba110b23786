"""Page extraction on small hand-built pages (all markup here is made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope import schemas
from hirescope.functions.page_text import classify_json, visible_text
from hirescope.operators import extract as X

FETCHED = datetime(2026, 6, 1, tzinfo=timezone.utc)


def listing(spark, rows):
    data = [
        (crawl, "hirenest", page, f"https://hirenest.example/vacancies?page={page}", FETCHED, html)
        for crawl, page, html in rows
    ]
    return spark.createDataFrame(data, schemas.LISTING_PAGE_SCHEMA)


def card(vid: int, reorder: bool = False) -> str:
    if reorder:
        return f"<a href='/vacancies/{vid}' class='x vacancy-card__title-link'>t</a>"
    return f'<a class="vacancy-card__title-link" href="/vacancies/{vid}">t</a>'


def page_html(ids, next_link: str | None = '<a class="next_page" href="?page=2">n</a>') -> str:
    promo = '<a href="/vacancies/promo">promo</a><a href="/companies/x">c</a>'
    return "<html><body>" + "".join(card(i, i % 2 == 0) for i in ids) + promo + (next_link or "") + "</body></html>"


def test_listing_links_first_occurrence_and_next_flag(spark):
    pages = listing(
        spark,
        [
            (1, 1, page_html([5, 6, 5, 7])),
            (1, 2, page_html([8], '<a class="next_page">no href</a>')),
            (1, 3, page_html([])),
        ],
    )
    rows = X.listing_page_links(pages).orderBy("page", "position").collect()
    got = [(r.page, r.url, r.position, r.has_next) for r in rows]
    assert got == [
        (1, "https://hirenest.example/vacancies/5", 1, True),
        (1, "https://hirenest.example/vacancies/6", 2, True),
        (1, "https://hirenest.example/vacancies/7", 3, True),
        (2, "https://hirenest.example/vacancies/8", 1, False),
    ]


def brute_force_collect(pages: dict[int, tuple[list[int], bool]], max_pages: int | None):
    """Page-by-page crawl loop: the definition the distributed version must match."""
    seen, order, page = set(), [], 1
    stop = None
    while page in pages:
        ids, has_next = pages[page]
        new = []
        for i in dict.fromkeys(ids):
            if i not in seen:
                seen.add(i)
                new.append(i)
                order.append((i, page))
        stop = page
        if not new or (max_pages and page >= max_pages) or not has_next:
            break
        page += 1
    return [(i, n + 1, p, stop) for n, (i, p) in enumerate(order)]


crawl_pages = st.dictionaries(
    st.integers(min_value=1, max_value=6),
    st.tuples(st.lists(st.integers(min_value=1, max_value=12), max_size=6), st.booleans()),
    min_size=1,
    max_size=6,
)


@settings(max_examples=15, deadline=None)
@given(crawl_pages, st.sampled_from([None, 0, 1, 2, 4]))
def test_collect_links_matches_page_loop(spark, pages, max_pages):
    rows = [
        (7, page, page_html(ids, '<a class="next_page" href="?p">n</a>' if nxt else None))
        for page, (ids, nxt) in pages.items()
    ]
    got = X.collect_listing_links(listing(spark, rows), max_pages).collect()
    got = sorted((int(r.url.rsplit("/", 1)[1]), r.link_order, r.page, r.stop_page) for r in got)
    assert got == sorted(brute_force_collect(pages, max_pages))


# ------------------------------------------------------------- detail pages

BASE_LD = {
    "@type": "JobPosting",
    "title": "LD title",
    "datePosted": "2026-05-16",
    "validThrough": "2026-06-16",
    "identifier": {"value": "77"},
    "hiringOrganization": {"name": "LD Org", "sameAs": "https://org.example"},
    "jobLocation": {"address": {"addressLocality": "Town", "addressCountry": {"name": "Land"}}},
    "baseSalary": {"currency": "USD", "value": {"minValue": 0, "value": 1000, "maxValue": 2000, "unitText": "HOUR"}},
}
BASE_STATE = {
    "vacancy": {
        "id": 42,
        "title": "State title",
        "description": "<p>Hello &amp; <b>world</b></p><style>p{}</style><!-- c -->",
        "remoteWork": "yes",
        "divisions": [{"title": "Backend"}, {"title": ""}],
        "skills": [{"title": "Go"}],
        "company": {"id": "5"},
        "publishedDate": {"date": "2026-05-16T10:00:00+03:00", "title": "today"},
    },
    "company": {"name": "State Co", "href": "/companies/sc", "url": {"href": "https://sc.example"}},
}


def detail_html(ld=None, state=None, raw_ld: str | None = None, raw_state: str | None = None) -> str:
    parts = ["<html><head><title>x</title></head><body>"]
    if raw_ld is not None or ld is not None:
        body = raw_ld if raw_ld is not None else json.dumps(ld)
        parts.append(f'<script type="application/ld+json">{body}</script>')
    if raw_state is not None or state is not None:
        body = raw_state if raw_state is not None else json.dumps(state)
        parts.append(f'<script data-ssr-state="true" type="application/json">{body}</script>')
    parts.append("</body></html>")
    return "".join(parts)


def details(spark, htmls, url="https://codevac.example/vacancies/99/"):
    rows = [(url, FETCHED, 200, h) for h in htmls]
    return spark.createDataFrame(rows, schemas.DETAIL_PAGE_SCHEMA)


def assembled(spark, *htmls):
    return X.assemble_records(details(spark, list(htmls))).collect()


def test_state_wins_and_ld_fills_gaps(spark):
    (row,) = assembled(spark, detail_html(BASE_LD, BASE_STATE))
    rec = row.record
    assert row.errors == []
    assert (rec.source, rec.id, rec.title) == ("codevac", "42", "State title")
    assert rec.company.id == 5 and rec.company.name == "State Co"
    assert rec.company.url == "https://codevac.example/companies/sc"
    assert rec.company.site == "https://sc.example"
    assert rec.remote is True
    assert rec.specializations == ["Backend"] and rec.skills == ["Go"]
    assert rec.locations == ["Town, Land"]
    assert rec.date_posted == "2026-05-16"
    assert rec.description_text == "Hello &\nworld"
    # The state has no salary, so the posting's base salary is used; minValue 0 falls through.
    assert (rec.salary.salary_from, rec.salary.salary_to, rec.salary.period) == (1000.0, 2000.0, "HOUR")


def test_page_without_scripts_is_a_valid_record(spark):
    (row,) = assembled(spark, detail_html())
    assert row.errors == []
    assert (row.record.id, row.record.title) == ("99", "")


def test_state_salary_with_only_nulls_still_wins(spark):
    state = json.loads(json.dumps(BASE_STATE))
    state["vacancy"]["salary"] = {"from": None, "to": None}
    (row,) = assembled(spark, detail_html(BASE_LD, state))
    assert row.record.salary.salary_from is None
    assert row.record.salary.period == "MONTH"


def test_duplicate_keys_keep_the_last_value(spark):
    raw = '{"vacancy": {"id": 1, "title": "first", "title": "second"}, "company": {}}'
    (row,) = assembled(spark, detail_html(BASE_LD, raw_state=raw))
    assert row.errors == []
    assert row.record.title == "second"


@pytest.mark.parametrize(
    "ld,state,raw_ld,code",
    [
        (None, None, '{"title": "x"', "ld_malformed"),
        ([BASE_LD], None, None, "ld_not_object"),
        (BASE_LD, {"vacancy": None}, None, "state_vacancy_not_object"),
        (BASE_LD, {"vacancy": {"skills": None}}, None, "skills_not_list"),
        (BASE_LD, {"vacancy": {"divisions": None}}, None, "divisions_not_list"),
        ({**BASE_LD, "identifier": "77"}, {"vacancy": {}}, None, "identifier_not_object"),
        ({**BASE_LD, "validThrough": "2026-06-16T15:30:00"}, BASE_STATE, None, "invalid_valid_through"),
        ({**BASE_LD, "datePosted": "soon"}, BASE_STATE, None, "invalid_date_posted"),
        ({**BASE_LD, "baseSalary": {"value": 5}}, {"vacancy": {}}, None, "base_salary_value_not_object"),
    ],
)
def test_failing_pages_become_dead_letters(spark, ld, state, raw_ld, code):
    html = detail_html(ld, state, raw_ld=raw_ld)
    letters = X.extraction_dead_letters(details(spark, [html])).collect()
    assert [(r.stage, r.source, r.vacancy_id, r.error) for r in letters] == [
        ("parse", "codevac", None, code)
    ]


def test_midnight_valid_through_is_accepted(spark):
    ld = {**BASE_LD, "validThrough": "2026-06-16T00:00:00"}
    (row,) = assembled(spark, detail_html(ld, BASE_STATE))
    assert row.errors == [] and row.record.valid_through == "2026-06-16"


@pytest.mark.parametrize(
    "job_location,expected",
    [
        ("Town", []),
        ({"address": "Text St"}, ["Text St"]),
        ([{"name": "Only name"}, 5, {"address": {}}], ["Only name"]),
        ({"address": {"addressRegion": "R", "addressCountry": "C"}}, ["R, C"]),
        ([{"address": {"addressCountry": {"name": ""}}}, {"address": ""}], []),
    ],
)
def test_location_shapes(spark, job_location, expected):
    ld = {**BASE_LD, "jobLocation": job_location}
    (row,) = assembled(spark, detail_html(ld, BASE_STATE))
    assert row.record.locations == expected


def test_messages_round_trip_the_record(spark):
    pages = details(spark, [detail_html(BASE_LD, BASE_STATE)])
    records = X.vacancy_records_from_pages(pages)
    (msg,) = X.encode_vacancy_messages(records).collect()
    assert msg.key == b"42" and msg.topic == X.VACANCY_TOPIC
    assert [(h.key, h.value) for h in msg.headers] == [
        ("source", b"codevac"),
        ("schema_version", b"1"),
        ("content_type", b"application/json"),
    ]
    value = json.loads(msg.value)
    assert value["id"] == "42" and value["banner_description"] is None
    assert value["salary"]["salary_from"] == 1000.0 and value["skills"] == ["Go"]


def test_dead_letter_messages_have_no_key(spark):
    pages = details(spark, [detail_html(raw_ld="{")])
    (msg,) = X.encode_dead_letter_messages(X.extraction_dead_letters(pages)).collect()
    assert msg.key is None and msg.topic == X.ERROR_TOPIC
    assert json.loads(msg.value) == {
        "stage": "parse",
        "source": "codevac",
        "url": "https://codevac.example/vacancies/99/",
        "error": "ld_malformed",
    }


def test_visible_text_rules():
    html = "<div> a </div><style>p{}</style><p>b&nbsp;</p><!-- hidden --><p>&lt;c&gt;</p>"
    assert visible_text(html) == "a\nb\n<c>"
    assert visible_text("") is None and visible_text(None) is None


def test_classify_json():
    assert classify_json(None) == ("absent", "{}")
    assert classify_json("") == ("absent", "{}")
    assert classify_json("[1]")[0] == "other"
    assert classify_json("{")[0] == "malformed"
    assert classify_json('{"a":1,"a":2}') == ("object", '{"a": 2}')


def test_scripts_inside_comments_are_skipped(spark):
    # Made-up page: the first state script is commented out, the second holds comment marks in its text.
    def script(text):
        return f'<script type="application/json" data-ssr-state="true">{text}</script>'

    hidden, shown = ('{"vacancy": {"id": %d, "title": "%s"}}' % pair for pair in ((1, "old"), (2, "a <!-- b")))
    html = f"<!-- {script(hidden)} --><p>x</p>{script(shown)}<!-- end -->"
    pages = spark.createDataFrame(
        [("https://a.example/vacancies/9", None, 200, html)],
        "url string, fetched_at timestamp, http_status int, html string",
    )
    assert X.embedded_json_documents(pages).first().state_vacancy_id == "2"


@pytest.mark.parametrize("job", ["vacancies", "dead_letters", "counts"])
def test_pages_reach_python_in_small_batches(spark, capsys, job):
    pages = spark.createDataFrame([], schemas.DETAIL_PAGE_SCHEMA)
    result = {
        "vacancies": lambda: X.encode_vacancy_messages(X.vacancy_records_from_pages(pages)),
        "dead_letters": lambda: X.encode_dead_letter_messages(X.extraction_dead_letters(pages)),
        "counts": lambda: X.extraction_run_counts(listing(spark, []), pages),
    }[job]()
    result.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
