"""Word analytics on located posts. Spark's own settings come from spark-submit or its defaults."""

import dataclasses
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordatlas.functions.geohash import MAX_PRECISION
from wordatlas.functions.text import CLASSIC, PROFILES
from wordatlas.jobs import chain, index, maintenance, maps, rollups
from wordatlas.operators.evidence import search_posts
from wordatlas.operators.heat import HeatStyle, View
from wordatlas.operators.maps import answer_maps, search_response, word_map
from wordatlas.operators.messages import parse_posts
from wordatlas.operators.requests import valid_requests
from wordatlas.operators.sketch import SketchSpec
from wordatlas.operators.statuses import LANGUAGE, SEARCH_TERM
from wordatlas.operators.tiles import Ramp
from wordatlas.operators.timelines import answer_timelines, word_timeline
from wordatlas.queries.catalog import all_queries
from wordatlas.session import build_session
from wordatlas.sources.index import read_index
from wordatlas.sources.points import read_points_csv
from wordatlas.sources.statuses import read_statuses
from wordatlas.sources.store import Store
from wordatlas.sources.tables import read_text_table
from wordatlas.sources.wire import Channel, read_wire_stream
from wordatlas.streaming import counts, episodes, places, searches
from wordatlas.streaming.ingest import start_index
from wordatlas.streaming.producer import POLL_INTERVAL, start_producer
from wordatlas.streaming.runner import BATCH_INTERVAL

_STREAM_STARTERS = {
    "word-counts": counts.start_word_counts,
    "sketch": counts.start_sketch,
    "closed-minutes": counts.start_closed_minutes,
    "top-words": counts.start_top_words,
    "cells": places.start_cells,
    "heat-grid": places.start_heat_grid,
    "episodes": episodes.start_episodes,
}

_REQUIRED_OPTION_HELP = {
    "archive": "Parquet table of posts",
    "before": "first day whose minutes are kept, as yyyy-MM-dd in UTC",
    "checkpoint": "folder in which the stream keeps its progress",
    "end": "last minute, as yyyy-MM-dd-HH-mm in UTC",
    "image": "new PNG file to write",
    "index": "folder of the index",
    "messages": "stored table of messages",
    "minute": "minute, as yyyy-MM-dd-HH-mm in UTC",
    "output": "folder to write to",
    "points": "folder of lat,lon CSV files without a header",
    "requests": "Parquet log of searches",
    "roll-ups": "folder of the index's roll-ups",
    "sink": "kafka://SERVERS/TOPIC, or a folder",
    "sites": "Parquet table of stand-in sites",
    "source": "kafka://SERVERS/TOPIC, or a folder of files with one message per line",
    "start": "first minute, as yyyy-MM-dd-HH-mm in UTC",
    "statuses": "folder in which statuses land as JSON Lines",
    "store": "folder of an index or another stored table",
    "tables": "folder that holds the input tables as NAME.parquet",
    "word": "search word",
    "work": "folder for the messages, the index and the checkpoints",
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish landed statuses that have no position, each at a stand-in site."""
    statuses = read_statuses(spark, args.statuses, streaming=True)
    sites = spark.read.parquet(args.sites)
    sink = Channel.parse(args.sink, **dict(args.option))
    start_producer(
        statuses,
        sites,
        sink,
        args.checkpoint,
        args.contains,
        args.lang,
        args.seed,
        args.every,
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Keep an exact or sketched word index current from the message stream."""
    sketch = _dataclass_from_args(SketchSpec, args) if args.sketch else None
    start_index(
        _read_message_stream(spark, args),
        args.index,
        args.precision,
        args.profile,
        sketch,
        args.every,
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table of the message stream current."""
    start = _STREAM_STARTERS[args.table]
    start(
        parse_posts(_read_message_stream(spark, args)), args.output, every=args.every
    ).awaitTermination()


def standing_searches(spark: SparkSession, args: Namespace) -> None:
    """Keep the answers to saved timeline searches current."""
    posts = parse_posts(_read_message_stream(spark, args))
    requests = valid_requests(spark.read.parquet(args.requests))
    searches.start_standing_searches(
        posts, requests, args.output, args.every
    ).awaitTermination()


def build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the exact index of an archive of posts in one run."""
    posts = read_text_table(spark, args.archive, "posts")
    index.build_index(posts, args.index, args.precision, args.profile)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive of posts into an index, exactly once."""
    print(
        "merged"
        if index.backfill_index(spark, args.archive, args.index)
        else "already merged"
    )


def roll_up(spark: SparkSession, args: Namespace) -> None:
    """Sum an index to coarser cells and longer periods."""
    rollups.roll_up_index(spark, args.index, args.output, args.day)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Retire the minute rows of old days whose roll-ups agree with them."""
    days = rollups.expire_index(spark, args.index, args.roll_ups, args.before)
    print("retired", ", ".join(days) or "nothing")


def retract(spark: SparkSession, args: Namespace) -> None:
    """Take all posts of some authors out of an index, and keep them out."""
    authors = spark.createDataFrame(
        [(author,) for author in args.author], "user_id string"
    )
    messages = spark.read.load(args.messages, args.format)
    print(
        "retracted", index.retract_authors(messages, args.index, authors), "new authors"
    )


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows of a table that a stream keeps, also while it runs."""
    return maintenance.read_live_table(spark, args.store)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the batches of a store into one row per key."""
    maintenance.compact_store(spark, args.store)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a store that its latest version does not read."""
    for folder in Store.at(spark, args.store).unused_folders():
        print(folder)


def timeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count one word in every minute of a range."""
    opened = read_index(spark, args.index)
    return word_timeline(opened, args.word, args.start, args.end, not args.literal)


def respond(spark: SparkSession, args: Namespace) -> None:
    """Print one timeline search as JSON: the chart's arrays, the total and the summary."""
    opened = read_index(spark, args.index)
    found = search_response(
        opened, args.word, args.start, args.end, not args.literal
    ).first()
    if found is None:
        raise ValueError("the start is after the end")
    parts = {name: json.loads(found[name]) for name in ("labels", "counts", "summary")}
    print(json.dumps({"word": found.word, "total": found.total, **parts}))


def posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the latest posts that hold all the words of each search in a log."""
    messages = read_text_table(spark, args.messages, "wire_messages")
    return search_posts(
        messages, valid_requests(spark.read.parquet(args.requests)), args.latest
    )


def answer_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a log of searches over areas and long ranges from an index and its roll-ups."""
    return rollups.search_roll_ups(
        spark.read.parquet(args.requests), args.index, args.roll_ups
    )


def locate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count one word in every cell where it was used in one minute."""
    return word_map(
        read_index(spark, args.index), args.word, args.minute, not args.literal
    )


def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a whole log of timeline searches, or of map searches."""
    opened = read_index(spark, args.index)
    log = spark.read.parquet(args.requests)
    requests = valid_requests(log, opened.profile, not args.literal)
    if "minute_label" in log.columns:
        return answer_maps(opened, requests)
    return answer_timelines(opened, requests).select("request_id", "minute", "n")


def export_points(spark: SparkSession, args: Namespace) -> None:
    """Write one map search as a point file, in place of an earlier export."""
    maps.export_map_points(spark, args.index, args.minute, args.word, args.output)


def heat_map(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reduce point files to the heat grid of a view."""
    view = _dataclass_from_args(View, args)
    style = _dataclass_from_args(HeatStyle, args)
    return maps.heat_map_from_csv(spark, args.points, view, style)


def draw(spark: SparkSession, args: Namespace) -> None:
    """Draw the heat of point files in one view as a PNG image."""
    view = _dataclass_from_args(View, args)
    style = _dataclass_from_args(HeatStyle, args)
    maps.draw_heat_view(spark, args.points, args.image, view, style, args.ramp)


def heat_pyramid(spark: SparkSession, args: Namespace) -> None:
    """Store the heat grids of point files at every zoom level, and optionally their tiles."""
    points = read_points_csv(spark, args.points)
    style = _dataclass_from_args(HeatStyle, args)
    maps.write_heat_pyramid(points, args.output, style, args.tiles, args.ramp)


def store_by_cell(spark: SparkSession, args: Namespace) -> None:
    """Store an archive of posts in spatial order."""
    maps.store_posts_by_cell(spark.read.parquet(args.archive), args.output)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish landed statuses, ingest the messages and answer a log of timeline searches."""
    sites = spark.read.parquet(args.sites)
    log = spark.read.parquet(args.requests)
    return chain.statuses_to_timelines(args.statuses, sites, log, args.work, args.seed)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of the input tables."""
    return all_queries()[args.name](spark, args.tables)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wordatlas", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, required: str, *groups: Callable) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option in required.split():
            sub.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTION_HELP[option]
            )
        for add_options in groups:
            add_options(sub)
        return sub

    sub = command(
        publish, "statuses sites sink checkpoint", _stream_options, _seed_option
    )
    sub.add_argument(
        "--contains", default=SEARCH_TERM, help="text that a status must contain"
    )
    sub.add_argument(
        "--lang", default=LANGUAGE, help="language that a status must have"
    )
    sub.set_defaults(every=POLL_INTERVAL)
    sub = command(ingest, "source index", _stream_options, _index_options)
    sub.add_argument(
        "--sketch", action="store_true", help="keep a sketch, not exact counts"
    )
    _add_dataclass_options(sub, SketchSpec)
    command(watch, "source output", _stream_options).add_argument(
        "table", choices=_STREAM_STARTERS
    )
    command(standing_searches, "source requests output", _stream_options)
    command(build_index, "archive index", _index_options)
    command(backfill, "archive index")
    sub = command(roll_up, "index output")
    sub.add_argument(
        "--day", action="append", help="a yyyy-MM-dd day to roll up; default all"
    )
    command(expire, "index roll-ups before")
    sub = command(retract, "messages index")
    sub.add_argument(
        "--author", action="append", required=True, help="an author's id; repeatable"
    )
    sub.add_argument("--format", choices=("parquet", "text"), default="parquet")
    command(read, "store", _result_options)
    command(compact, "store")
    command(unused, "store")
    command(timeline, "index start end word", _search_options)
    command(respond, "index start end word", _literal_option)
    sub = command(posts, "messages requests", _result_options)
    sub.add_argument(
        "--latest", type=int, default=10, help="posts to show for each search"
    )
    command(answer_areas, "index roll-ups requests", _result_options)
    command(locate, "index minute word", _search_options)
    command(answer, "index requests", _search_options)
    command(export_points, "index minute word output")
    sub = command(heat_map, "points", _result_options)
    _add_dataclass_options(sub, View)
    _add_dataclass_options(sub, HeatStyle)
    sub = command(draw, "points image", _ramp_option)
    _add_dataclass_options(sub, View)
    _add_dataclass_options(sub, HeatStyle)
    sub = command(heat_pyramid, "points output", _ramp_option)
    sub.add_argument(
        "--tiles", action="store_true", help="also draw and store PNG tiles"
    )
    _add_dataclass_options(sub, HeatStyle)
    command(store_by_cell, "archive output")
    command(run_all, "statuses sites requests work", _seed_option, _result_options)
    sub = command(query, "tables", _result_options)
    sub.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as refusal:
        parser.error(str(refusal))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_wire_stream(spark, Channel.parse(args.source, **dict(args.option)))


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", default=BATCH_INTERVAL, help="interval between batches"
    )
    parser.add_argument(
        "--drain",
        dest="every",
        action="store_const",
        help="take in what is there now and stop",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark option for the topic or folder of messages",
    )


def _seed_option(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, default=0, help="seed of the draw of sites")


def _index_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--precision", type=int, default=MAX_PRECISION, help="geohash characters"
    )
    parser.add_argument(
        "--profile", choices=PROFILES, default=CLASSIC, help="word rule"
    )


def _ramp_option(parser: ArgumentParser) -> None:
    explained = "colours by opacity, such as 0.2:000080,1:ffff00"
    parser.add_argument("--ramp", type=Ramp.parse, default=Ramp(), help=explained)


def _literal_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--literal", action="store_true", help="search for words exactly as typed"
    )


def _search_options(parser: ArgumentParser) -> None:
    _literal_option(parser)
    _result_options(parser)


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="rows to print without --output"
    )


def _add_dataclass_options(parser: ArgumentParser, parameters: type) -> None:
    """One option per field of a data class, with the field's default."""
    group = parser.add_argument_group(parameters.__doc__.partition(".")[0])
    for field in dataclasses.fields(parameters):
        option = "--" + field.name.replace("_", "-")
        default = field.default
        group.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def _dataclass_from_args(parameters: type, args: Namespace):
    return parameters(
        *(getattr(args, field.name) for field in dataclasses.fields(parameters))
    )
