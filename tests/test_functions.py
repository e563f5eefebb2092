from datetime import date, datetime

from pyspark.sql import functions as F

from flocklens.functions import bodies, ids, times


def evaluate(spark, expression, values):
    """Evaluate the expression for each input value, supplied in column 'it'."""
    input_df = spark.range(1).select(F.posexplode(F.lit(values)).alias("n", "it"))
    return [row[0] for row in input_df.select(expression).collect()]


def test_split_id_treats_only_positive_ids_as_users(spark):
    id_parts = F.struct(*ids.split_id("it", "id", "is_user"))
    assert evaluate(spark, id_parts, [5, -5, 0]) == [(5, 1), (5, 0), (0, 0)]


def test_parse_id_requires_ascii_digits_and_trims_spaces_and_tabs(spark):
    valid = {
        " 12\t": 12,
        "+7": 7,
        "-007": -7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = ["", "1 2", "1.0", "1e3", "٣", "12\n", " 12", str(2**63)]
    assert evaluate(spark, ids.parse_id("it"), list(valid)) == list(valid.values())
    assert evaluate(spark, ids.parse_id("it"), invalid) == [None] * len(invalid)


def test_parse_date_requires_valid_iso_date(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-4-01",
        " 2024-04-01",
        "2024-04-01\n",
        "01.04.2024",
    ]
    assert evaluate(spark, times.parse_date("it"), inputs) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_epoch_conversion_uses_given_time_zone_over_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    local_ts = times.from_epoch("it", "Europe/Moscow")
    assert evaluate(spark, local_ts, [1511913600]) == [datetime(2017, 11, 29, 3)]
    assert evaluate(spark, times.to_epoch(local_ts, "Europe/Moscow"), [1511913600]) == [
        1511913600
    ]


def test_hours_between_ignores_session_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    hours = times.hours_between(
        times.moment("2024-03-10"), F.col("it").cast("timestamp_ntz")
    )
    assert evaluate(spark, hours, ["2024-03-10 02:30:00", "2024-03-09 12:00:00"]) == [
        2.5,
        -12,
    ]


def test_is_well_formed_requires_exactly_one_standard_json_value(spark):
    # Synthetic malformed response bodies.
    malformed = [
        "",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{}}",
        "[1]]",
        "{'a':1}",
        '{"a":NaN}',
        "[01]",
    ]
    valid = ["{}", " [] ", "null", "5", '"a"', '{"a":1,"a":2}', '{"is_whole":false}']
    assert not any(evaluate(spark, bodies.is_well_formed("it"), malformed))
    assert all(evaluate(spark, bodies.is_well_formed("it"), valid))


def test_parse_json_does_not_coerce_object_to_array(spark):
    size = F.size(bodies.parse_json("it", "array<struct<a: int>>"))
    assert evaluate(spark, size, ['[{"a":1}]', '{"a":1}', "{}", "[]"]) == [
        1,
        None,
        None,
        0,
    ]


def test_has_field_matches_only_top_level_fields(spark):
    inputs = ['{"error":null}', '{"a":{"error":1}}', '[{"error":1}]']
    assert evaluate(spark, bodies.has_field("it", "error"), inputs) == [
        True,
        False,
        False,
    ]


def test_trailing_content_after_json_value_is_rejected(spark):
    # Synthetic malformed response bodies.
    suffixes = [',"x":1', ',"value":{"count":1}', ',"is_whole":true}', "}"]
    inputs = [f'{{"count":0}}{suffix}' for suffix in suffixes]
    assert evaluate(spark, bodies.is_well_formed("it"), inputs) == [False] * 4
    assert (
        evaluate(spark, bodies.parse_json("it", "struct<count: int>"), inputs)
        == [None] * 4
    )
