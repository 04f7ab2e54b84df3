"""The rules for fields, lines and headers, by example. The corrupted text is made up for the tests."""

import random
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq

from tests.awkward_data import (
    EDGE_CASE_NUMBER_STRINGS,
    EDGE_CASE_TIMESTAMP_STRINGS,
    to_arrow_table,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.rows import frame, key, explain_plan, collect_sorted_tuples
from tillroll.definitions import sql_definitions
from tillroll.functions.fields import (
    NULL_MARKERS,
    parse_amount,
    parse_id,
    parse_key,
    unless_missing,
)
from tillroll.functions.timestamps import infer_timestamp, parse_timestamp
from tillroll.plans.ingest import queries, uploads
from tillroll.sources.csv_files import HEADER
from tillroll.sources.inputs import INPUT_SCHEMAS


def assert_parses(spark, parser, valid: dict, invalid: list) -> None:
    expected = valid | dict.fromkeys([*invalid, "", None])
    texts = frame(spark, "text string", [(text,) for text in expected])
    assert dict(texts.select("text", parser("text")).collect()) == expected


def times(examples: dict[str, str]) -> dict[str, datetime]:
    return {text: datetime.fromisoformat(time) for text, time in examples.items()}


def make_upload_tables(spark, *files: list[str | None]):
    """Files, given as a header and lines, as the two upload tables."""
    heads = [
        (file_id, "a.csv", datetime(2026, 1, 1), file[0])
        for file_id, file in enumerate(files)
    ]
    lines = [(file_id, line) for file_id, file in enumerate(files) for line in file[1:]]
    numbered = [(line_id, *line) for line_id, line in enumerate(lines)]
    return frame(spark, INPUT_SCHEMAS["upload_files"], heads), frame(
        spark, INPUT_SCHEMAS["upload_lines"], numbered
    )


def test_amounts(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        ".5": "0.5",
        " +7. ": "7",
        "99999999.994": "99999999.99",
        "0.004" + "9" * 60: "0",
        "0e99999999999": "0",
        "1e-99999999999": "0",
        "0." + "0" * 60 + "5e61": "5",
    }
    invalid = [
        "99999999.995",
        "1e99999999999",
        "1,000.5",
        "$5",
        "inf",
        "5d",
        " ",
        ".",
        "1e",
        "５",
        "5\n",
    ]
    assert_parses(
        spark,
        parse_amount,
        {text: Decimal(value) for text, value in valid.items()},
        invalid,
    )


def test_ids(spark):
    valid = {
        "12.0": 12,
        "+12": 12,
        "0012": 12,
        "1.15e1": 12,
        "-0.5": -1,
        "-2147483648": -(2**31),
    }
    assert_parses(
        spark, parse_id, valid, ["2147483648", "2147483647.5", "NA", "12L", "0x12"]
    )


def test_keys(spark):
    canonical = key(0xFACE)
    digits = canonical.replace("-", "")
    spellings = [
        canonical,
        canonical.upper(),
        digits,
        f"{{{digits}}}",
        "-".join(digits[n : n + 4] for n in range(0, 32, 4)),
    ]
    invalid = [
        f"{{{digits}",
        f" {canonical}",
        f"{canonical}-",
        f"{canonical}\n",
        digits[1:],
        f"{digits[:3]}-{digits[3:]}",
    ]
    assert_parses(spark, parse_key, dict.fromkeys(spellings, canonical), invalid)


def test_null_markers_must_match_exactly(spark):
    assert_parses(
        spark,
        unless_missing,
        {text: text for text in (" NA", "Null", " ", "0")},
        list(NULL_MARKERS),
    )


def test_times(spark):
    valid = {
        "03/04/2025": "2025-03-04",
        "13/04/2025": "2025-04-13",
        "2025-03-04T10:00:00+02:00": "2025-03-04 08:00",
        "2025-03-04 23:50-00:30": "2025-03-05 00:20",
        "2025-03-09 02:30:00.000001": "2025-03-09 02:30:00.000001",
        "2025/3/9 2:30": "2025-03-09 02:30",
        "20250304 12:00:01.5 am": "2025-03-04 00:00:01.500",
        " FEB 29, 2024 12:05 PM ": "2024-02-29 12:05",
    }
    invalid = [
        "2025-02-30",
        "2025-01-01 24:00:00",
        "1677-12-31 00:00:00",
        "2025-01-01 13:00 PM",
        "2025-01-01 1:00+18:01",
    ]
    assert_parses(spark, parse_timestamp, times(valid), invalid)


def test_inferred_times_never_depend_on_the_day_of_the_run(spark):
    valid = {
        "14-Mar-25": "2025-03-14",
        "15 January 2026 3pm": "2026-01-15 15:00",
        "20.01.2026 13h28": "2026-01-20 13:28",
        "2026年1月17日": "2026-01-17",
        "Tue, 04 Mar 2025 10:00:00 +0200": "2025-03-04 08:00",
        "2025-03-04 10:00 UTC+2": "2025-03-04 08:00",
        "4 March 2025 10:00+02:00": "2025-03-04 08:00",
        "04/Mar/2025:23:50:00 -0030": "2025-03-05 00:20",
        "Tue Mar  4 10:00:00 GMT 2025": "2025-03-04 10:00",
        "10:30 March 5, 2025": "2025-03-05 10:30",
        "Sunday, the 21ST OF SEPT. 1997 at 12:05 a.m.": "1997-09-21 00:05",
        "2025 Jan 1st": "2025-01-01",
        "03.01.2026, 6:54:14.1234567": "2026-03-01 06:54:14.123456",
        "22/11/69": "1969-11-22",
        "5aug68": "2068-08-05",
        "20250309T023000Z": "2025-03-09 02:30",
    }
    incomplete = [
        "now",
        "today",
        "10:30",
        "10:30:00+02:00",
        "3pm",
        "March 5",
        "10:30 March 5",
        "10:30 5th",
        "2025",
    ]
    incomplete += ["1999.5", "2025Q1", "March 2025", "1.2.3", "last week"]
    impossible = [
        "2025-02-30",
        "5 May 2300",
        "11-27-2025 25:10",
        "1 May 2025 10:61",
        "1 May 2025 13pm",
        "9" * 400,
    ]
    unknown = [
        "2025-01-01 10:00 EST",
        "2025-01-01 10:00 approx",
        "1 May 2025|1|2|3",
        "1 May 2025 10:00 11:00",
    ]
    assert_parses(
        spark, infer_timestamp, times(valid), incomplete + impossible + unknown
    )


def test_times_as_people_typed_them_are_read_as_pandas_reads_them(spark, sample_dir):
    written = spark.read.parquet(f"{sample_dir}/written_times.parquet")
    rows = written.select("time_text", infer_timestamp("time_text")).collect()
    recovered = [(pd.Timestamp(text), time) for text, time in rows if time]
    assert len(recovered) > 0.8 * len(rows)
    assert all(
        (read.tz_convert(None) if read.tz else read).floor("us") == time
        for read, time in recovered
    )


def test_inference_copes_with_a_batch_that_leaves_it_nothing(spark):
    for texts in ([None], ["soon"], ["1 of those days"]):
        rows = frame(spark, "text string", [(text,) for text in texts])
        assert collect_sorted_tuples(rows.select(infer_timestamp("text"))) == [(None,)]


def test_inference_only_recovers_what_the_fixed_forms_refuse(spark, sample_dir):
    strict = queries.parse_timestamps(spark, sample_dir).toDF(
        "row_id", "strict_status", "strict_time"
    )
    both = queries.parse_free_form_timestamps(spark, sample_dir).join(strict, "row_id")
    assert set(
        collect_sorted_tuples(
            both, "strict_status", "status", "strict_time <=> transaction_time"
        )
    ) == {
        ("ok", "ok", True),
        ("missing", "missing", True),
        ("invalid", "invalid", True),
        ("invalid", "inferred", False),
    }
    assert "Python" not in explain_plan(both)


def test_lines_are_bound_by_their_own_header(spark):
    header = '\ufeff"timestamp",product_id,user_id,transaction_id,transaction_amount'
    lines = [
        '"Jan 2, 2025",p,"say ""u""",k, 5',
        '"NA",""',
        "  ",
        "t,p,u,k,a,",
        't,p"p',
        '"t,p',
    ]
    bound = uploads.extract_fields(
        *make_upload_tables(spark, [header, *lines], ["user_id", "1"])
    ).drop("file_id")
    nothing = [None] * 5
    assert collect_sorted_tuples(bound) == [
        (0, False, "k", 'say "u"', "p", "Jan 2, 2025", " 5"),
        (1, False, *nothing),
        (3, True, *nothing),
        (4, True, *nothing),
        (5, True, *nothing),
    ]


def test_headers_name_their_missing_and_extra_columns(spark):
    headers = [
        HEADER,
        HEADER.replace("timestamp", "Timestamp"),
        f"{HEADER},,user_id",
        None,
    ]
    screened = uploads.validate_files(
        *make_upload_tables(spark, *([header] for header in headers))
    )
    assert collect_sorted_tuples(
        screened, "file_id", "missing_columns", "extra_columns", "admitted"
    ) == [
        (0, [], [], True),
        (1, ["timestamp"], ["Timestamp"], False),
        (2, [], ["", "user_id"], False),
        (3, HEADER.split(","), [], False),
    ]


def test_resent_files_are_compared_whole_through_a_deep_hash_tree(spark):
    body = [str(number) for number in range(40)]
    bodies = [
        body,
        body,
        body[::-1],
        [*body[:-1], "x"],
        [*body, ""],
        ["01", *body[2:]],
        body,
    ]
    files = [[HEADER, *lines] for lines in bodies] + [[None], [""], [None]]
    resent = uploads.find_duplicate_files(
        *make_upload_tables(spark, *files), digests_per_node=7
    )
    assert collect_sorted_tuples(resent) == [(1, 0, 40), (6, 0, 40), (9, 7, 0)]


def test_randomly_damaged_fields_are_judged_as_the_sql_definitions_say(spark, tmp_path):
    draw = random.Random(0)

    def damaged(examples: list[str | None]) -> str:
        text = draw.choice(examples) or ""
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text = (
                text[:at]
                + draw.choice([*"0123456789012+-:./, eETZ{}", "", ""])
                + text[at + draw.randrange(2) :]
            )
        return text

    keys = [key(1), key(2).upper().replace("-", ""), f"{{{key(3)}}}"]
    fields = [
        keys,
        EDGE_CASE_NUMBER_STRINGS,
        EDGE_CASE_NUMBER_STRINGS,
        EDGE_CASE_TIMESTAMP_STRINGS,
        EDGE_CASE_NUMBER_STRINGS,
    ]
    rows = [(row_id, *map(damaged, fields)) for row_id in range(30_000)]
    write_tables(tmp_path, empty=True)
    pq.write_table(
        to_arrow_table(rows, INPUT_SCHEMAS["staged_rows"]),
        tmp_path / "staged_rows.parquet",
    )
    for query in (
        queries.normalize_ids,
        queries.parse_amounts,
        queries.parse_timestamps,
    ):
        assert_same_rows(
            query(spark, str(tmp_path)),
            run_sql(str(tmp_path), sql_definitions()[query.__name__]),
        )
    assert queries.parse_free_form_timestamps(
        spark, str(tmp_path)
    ).toArrow().num_rows == len(rows)
