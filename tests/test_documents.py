"""Tests for validating company facts documents and flattening them into rows."""

import json
from datetime import date

import pytest

from factorlake.config import PER_SHARE_TAG_MAP
from factorlake.operators import facts, fetches, filing_quality
from factorlake.sources.documents import read_company_facts
from tests.builders import (
    column,
    make_document,
    make_fetch,
    pad_cik,
    make_record,
    rows,
    table,
)

# The malformed response bodies below are synthetic.
VALID_DOCUMENT = make_document(
    7, Assets=[make_record("2020-03-31", 1), make_record(None, None)]
)
VERDICT_CASES = [
    (VALID_DOCUMENT, "ok", 2),
    (json.dumps(json.loads(VALID_DOCUMENT), indent=2) + "\n", "ok", 2),
    (make_document("007"), "ok", 0),
    ('{"cik": 7, "facts": {}, "end": 3, "extra": {"label": []}}', "ok", 0),
    (
        '{"cik": 7, "facts": {"a": null, "b": {"c": null, "d": {"units": {"u": null, "v": [{}]}}, "e": {}}}}',
        "ok",
        1,
    ),
    (
        make_document(
            7, Assets=[make_record("20200331", 1, fp="3", form="true", accn="[1]")]
        ),
        "ok",
        1,
    ),
    (None, "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    ("<html></html>", "malformed", None),
    (VALID_DOCUMENT[:-1], "malformed", None),
    (VALID_DOCUMENT + "}", "malformed", None),
    (VALID_DOCUMENT + " trailing", "malformed", None),
    (f"{VALID_DOCUMENT},{VALID_DOCUMENT}", "malformed", None),
    (f"[{VALID_DOCUMENT}]", "malformed", None),
    (VALID_DOCUMENT.replace('"', "'"), "malformed", None),
    ('{"cik": 7, "facts": []}', "malformed", None),
    ('{"cik": true, "facts": {}}', "malformed", None),
    ('{"cik": "seven", "facts": {}}', "malformed", None),
    ('{"cik": 7, "entityName": 5}', "malformed", None),
    ('{"cik": 7, "facts": {"dei": {"Tag": {"label": {}}}}}', "malformed", None),
    (make_document(7, Assets=[make_record("2020-03-31", "1")]), "malformed", None),
    (
        make_document(7, Assets=[make_record("2020-03-31", float("nan"))]),
        "malformed",
        None,
    ),
    (
        make_document(7, Assets=[make_record("2020-03-31", 1, fy="2020")]),
        "malformed",
        None,
    ),
    (make_document(7, Assets=[make_record(20200331, 1)]), "malformed", None),
    (
        make_document(7, Other=[make_record("2020-03-31", 1, form=False)]),
        "malformed",
        None,
    ),
    ("{}", "no_cik", None),
    ('{"cik": null, "facts": {}}', "no_cik", None),
    ('{"CIK": 7, "facts": {}}', "no_cik", None),
    ('{"cik": 8}', "wrong_cik", None),
    ('{"cik": 7, "facts": null}', "no_facts", None),
]


def documents(*bodies):
    fetch_log = [
        make_fetch(fetch_id, json.loads(body)["cik"], body)
        for fetch_id, body in enumerate(bodies)
    ]
    return fetches.get_latest_documents(table("fact_documents", fetch_log))


def test_validation_assigns_expected_verdicts():
    fetch_log = table(
        "fact_documents",
        [
            make_fetch(fetch_id, "07", body)
            for fetch_id, (body, *_) in enumerate(VERDICT_CASES)
        ],
    )
    actual = rows(
        fetches.validate_documents(fetch_log), "fetch_id", "verdict", "record_count"
    )
    assert [
        (VERDICT_CASES[fetch_id][0], *outcome) for fetch_id, *outcome in actual
    ] == VERDICT_CASES


def test_uses_latest_successful_fetch_without_fallback():
    fetch_log = table(
        "fact_documents",
        [
            make_fetch(1, "7", VALID_DOCUMENT, hours=1),
            make_fetch(2, "007", VALID_DOCUMENT, hours=1),
            make_fetch(3, "7", VALID_DOCUMENT, hours=0),
            make_fetch(4, "7", None, hours=2, status=503),
            make_fetch(5, "8", make_document(8), hours=0),
            make_fetch(6, "8", "", hours=1),
        ],
    )
    assert rows(fetches.get_latest_fetches(fetch_log), "fetch_id") == [(2,), (6,)]
    assert rows(fetches.get_latest_documents(fetch_log), "cik") == [(pad_cik(7),)]
    assert column(fetches.validate_documents(fetch_log), "is_newest", "fetch_id") == [
        False,
        True,
        False,
        False,
        True,
    ]


def test_reads_documents_from_folder(spark, tmp_path):
    (tmp_path / "0000000007.json").write_text(
        json.dumps(json.loads(VALID_DOCUMENT), indent=1)
    )
    (tmp_path / "CIK8.json").write_text(VALID_DOCUMENT)
    (tmp_path / "notes.txt").write_text("not a document")
    validated_df = fetches.validate_latest_fetches(
        read_company_facts(spark, str(tmp_path))
    )
    assert rows(validated_df, "cik", "verdict") == [
        (pad_cik(7), "ok"),
        (pad_cik(8), "wrong_cik"),
    ]


def test_flatten_facts_keeps_invalid_and_empty_records():
    body = make_document(
        7,
        Odd={
            "EUR": [make_record("2020-02-30", 5, None, "H1", start="2020-01-01"), {}],
            "USD": [],
        },
    )
    flattened_df = facts.flatten_facts(documents(body))
    assert rows(flattened_df.drop("cik")) == [
        ("Odd", "EUR", 0, date(2020, 1, 1), None, None, "H1", None, 5),
        ("Odd", "EUR", 1, None, None, None, None, None, None),
    ]


@pytest.fixture
def company():
    return documents(
        make_document(
            7,
            Revenues=[
                make_record("2019-03-31", 80),
                make_record("2020-03-31", 100),
                make_record("2020-06-30", 210, fp="Q2"),
                make_record("2020-06-30", 110, fp="Q2"),
                make_record("2020-08-31", 1, fp="Q3"),
                make_record("2020-09-30", None, fp="Q3"),
            ],
            Assets=[
                make_record("2020-03-31", 999, None, None),
                make_record("2019-12-31", 300),
            ],
            StockholdersEquity={"USD": [], "EUR": [make_record("2020-03-31", 1)]},
            StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest=[
                make_record("2020-03-31", 100)
            ],
            TotalEquityGross=[
                make_record("2020-03-31", 101),
                make_record("2020-06-30", 120, fp="Q2"),
            ],
            EarningsPerShareDiluted={"USD/shares": [make_record("2020-03-31", 1.5)]},
        )
    )


REPORT_COLUMNS = ("period_end", "fp", "assets", "equity", "revenue", "eps_diluted")


def test_uses_one_tag_per_company_across_all_periods(company):
    assert rows(facts.build_bronze_rows(company), *REPORT_COLUMNS) == [
        (date(2019, 12, 31), "Q1", 300, None, None, None),
        (date(2020, 3, 31), "Q1", None, 100, 100, None),
        (date(2020, 6, 30), "Q2", None, None, 110, None),
    ]


def test_per_period_tag_fallback_preserves_values(company):
    assert rows(
        facts.build_bronze_rows(company, PER_SHARE_TAG_MAP, "period"), *REPORT_COLUMNS
    ) == [
        (date(2019, 12, 31), "Q1", 300, None, None, None),
        (date(2020, 3, 31), "Q1", None, 100, 100, 1.5),
        (date(2020, 6, 30), "Q2", None, 120, 110, None),
        (date(2020, 8, 31), "Q3", None, None, 1, None),
    ]


def test_selects_tag_before_filtering_records():
    documents_df = documents(
        make_document(
            7,
            StockholdersEquity=[make_record("2020-03-31", 1, fp="H1")],
            TotalEquityGross=[make_record("2020-03-31", 2)],
        )
    )
    assert facts.build_bronze_rows(documents_df).isEmpty()
    assert rows(filing_quality.selected_tag_coverage(documents_df)) == [
        (pad_cik(7), "equity", "StockholdersEquity", 1, 1, 0, 1)
    ]


def test_detects_reverted_restatement():
    versions = [("2020-05-01", 10), ("2021-05-01", 10), ("2020-08-01", 12)]
    quarterly = [
        make_record("2020-03-31", amount, start="2020-01-01", filed=filed)
        for filed, amount in versions
    ]
    annual = make_record("2020-03-31", 40, start="2019-04-01", filed="2020-05-01")
    restated_df = filing_quality.find_restated_facts(
        facts.flatten_facts(documents(make_document(7, Revenues=[*quarterly, annual])))
    )
    assert rows(restated_df.drop("cik", "tag", "unit", "period_end")) == [
        (90, 2, date(2020, 5, 1), 10, date(2021, 5, 1), 10)
    ]


def test_rejects_trailing_content_except_whitespace():
    # Deliberately malformed: these suffixes try to break out of the brackets that wrap the body during parsing.
    suffixes = [
        '],"x":[1',
        '],"x":[',
        '],"items":[',
        "]}}",
        '],"closed":true}',
        ",null",
        ",",
        " x",
        " \n\t",
    ]
    fetch_log = [
        make_fetch(fetch_id, 1, '{"cik":1,"facts":{}}' + suffix)
        for fetch_id, suffix in enumerate(suffixes)
    ]
    verdicts = rows(
        fetches.validate_documents(table("fact_documents", fetch_log)),
        "fetch_id",
        "verdict",
    )
    assert verdicts == [*((fetch_id, "malformed") for fetch_id in range(8)), (8, "ok")]
