"""Tests for the message format and producer, using synthetic statuses and messages."""

import json
import math
from collections import Counter

import pytest

from tests import odd_rows, plain
from tests.support import SITE_A, make_posts, rows
from wordatlas.operators.messages import POST_COLUMNS, parse_posts, serialize_posts
from wordatlas.operators.statuses import assign_locations, select_statuses
from wordatlas.operators.tokens import split_words
from wordatlas.queries import intake
from wordatlas.sources.tables import SCHEMAS, read_table
from wordatlas.sources.wire import Channel


def make_messages(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "value string"
    ).coalesce(2)


def assert_uniform_sampling(sample: Counter, population: Counter) -> None:
    assert set(sample) <= set(population)
    for value, count in population.items():
        probability = count / population.total()
        stddev = math.sqrt(sample.total() * probability * (1 - probability))
        assert abs(sample[value] - sample.total() * probability) <= 5 * stddev


def test_parsing_matches_strict_json_parser(spark):
    edge_cases = [
        odd_rows.VALID_MESSAGE.replace("}", ",}", 1),
        odd_rows.VALID_MESSAGE[:-1] + ",}",
        odd_rows.VALID_MESSAGE[:-1] + ', "text": "the last one counts"}',
        odd_rows.VALID_MESSAGE.replace("51.5522", "NaN"),
        odd_rows.VALID_MESSAGE.replace("51.5522", "+51"),
        odd_rows.VALID_MESSAGE.replace("51.5522", "051"),
        odd_rows.VALID_MESSAGE.replace("rain", "raw\ttab"),
        odd_rows.VALID_MESSAGE.replace('"rain"', "'rain'"),
        odd_rows.VALID_MESSAGE + "]",
        odd_rows.VALID_MESSAGE + '],"seal":42}',
    ]
    truncated = [
        odd_rows.VALID_MESSAGE[:length] for length in range(len(odd_rows.VALID_MESSAGE))
    ]
    values = [None, *odd_rows.MESSAGES, *edge_cases, *truncated]
    for row in rows(parse_posts(make_messages(spark, values), "flag")):
        status, post = plain.parse_message(row.value)
        expected = {
            "value": row.value,
            "status": status,
            **(post or dict.fromkeys(POST_COLUMNS)),
        }
        assert row.asDict() == expected


def test_parsing_drops_or_raises_on_invalid_messages(spark):
    messages = make_messages(spark, [odd_rows.VALID_MESSAGE, "not JSON"])
    assert parse_posts(messages, "drop").count() == 1
    with pytest.raises(Exception, match="invalid message: bad_record"):
        parse_posts(messages, "error").count()


def test_legacy_parser_truncates_at_comma_and_does_not_unescape(spark):
    texts = ["Rain today, sun tomorrow", "café", "one\ntwo"]
    messages = make_messages(
        spark, [plain.make_message(odd_rows.NOON, SITE_A, t) for t in texts]
    )
    words = [
        row.word for row in split_words(parse_posts(messages, legacy=True)).collect()
    ]
    assert words == ["rain", "today", "cafue", "onentwo"]


def test_serialized_post_matches_wire_format(spark):
    posts = make_posts(
        spark, ("2024-01-01 09:30:12.9", (51.41, -0.27), 'Fog, "again"\n#bus')
    )
    assert list(json.loads(serialize_posts(posts).first().value).items()) == [
        ("id", "0"),
        ("timestamp", "2024-01-01 09:30:12+00:00"),
        ("coordinates", " { 'type': 'Point', 'coordinates': [51.41, -0.27]}"),
        ("text", 'Fog, "again"\n#bus'),
    ]


def test_producer_publishes_eligible_statuses_with_uniformly_sampled_sites(
    spark, tables
):
    expected = [
        (
            status.author["id_str"],
            str(status.created_at.replace(microsecond=0)),
            status.text,
        )
        for status in tables.rows("statuses")
        if "#" in (status.text or "")
        and status.lang == "en-us"
        and status.coordinates is None
        if status.created_at and status.author and status.author["id_str"] is not None
    ]
    published = rows(intake.publish_statuses(spark, tables.folder))
    assert Counter(
        (row.user_id, row.time_text, row.text) for row in published
    ) == Counter(expected)
    assert len(set(published)) == len(set(expected))

    points = (
        json.loads(row.point_text.replace("'", '"'))["coordinates"]
        for row in set(published)
    )
    sites = [(site.lat, site.lon) for site in tables.rows("sites")]
    valid_site_counts = Counter(site for site in sites if plain.in_range(*site))
    assert_uniform_sampling(Counter(map(tuple, points)), valid_site_counts)


def test_locate_statuses_imputes_only_missing_or_invalid_coordinates(spark, tables):
    located = {
        row.status_id: row for row in rows(intake.locate_statuses(spark, tables.folder))
    }
    sites = {
        s.site_id: s[1:] for s in tables.rows("sites") if plain.in_range(s.lat, s.lon)
    }
    statuses = tables.rows("statuses")
    assert set(located) == {status.status_id for status in statuses}
    for status in statuses:
        row, coords = (
            located[status.status_id],
            (status.coordinates or {}).get("coordinates") or [],
        )
        if len(coords) == 2 and plain.in_range(coords[1], coords[0]):
            assert row[1:] == (False, None, coords[1], coords[0])
        else:
            assert row.imputed and (row.lat, row.lon) == sites[row.site_id]
    sampled_site_counts = Counter(
        row.site_id for row in located.values() if row.imputed
    )
    assert_uniform_sampling(sampled_site_counts, Counter(list(sites)))


def test_site_sampling_depends_on_seed_but_not_row_order(spark, tables):
    sites = read_table(spark, tables.folder, "sites")
    ids = spark.range(300)
    baseline = sorted(assign_locations(ids, sites, "id").collect())
    reordered = sites.orderBy("lon").repartition(3)
    assert (
        sorted(assign_locations(ids.repartition(5), reordered, "id").collect())
        == baseline
    )
    assert sorted(assign_locations(ids, sites, "id", seed=1).collect()) != baseline


def test_assign_locations_raises_without_valid_sites(spark):
    sites = spark.createDataFrame([(1, 91.0, 0.0)], SCHEMAS["sites"])
    with pytest.raises(ValueError, match="no site"):
        assign_locations(spark.range(1), sites, "id")


def test_statuses_are_filtered_by_term_and_exact_language(spark):
    data = [("#a", "en-us"), ("#b", "EN-US"), ("c", "en-us"), (None, None)]
    statuses = spark.createDataFrame(data, "text string, lang string")
    assert [row.text for row in select_statuses(statuses).collect()] == ["#a", "#b"]
    assert [row.text for row in select_statuses(statuses, "c", "en-us").collect()] == [
        "c"
    ]


def test_kafka_topic_is_read_from_earliest_offset():
    topic = Channel.parse("kafka://one.example:9092,two.example:9092/posts")
    assert (topic.format, topic.options["topic"]) == ("kafka", "posts")
    assert topic.read_options(cores=2) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000000",
    }
    assert Channel.parse("/data/messages") == Channel(
        "text", {"path": "/data/messages"}
    )
    with pytest.raises(ValueError, match="TOPIC"):
        Channel.parse("kafka://one.example:9092")
