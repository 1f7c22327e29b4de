"""Parsing of event lines and training-export lines into typed rows.

Event line: ``observed_at,neigh_key,price`` (field 0 is never needed).
Training line: ``neigh_id,listing_id,district,rooms,price,income_index``.
Both are split at every comma with no quoting, after trailing empty fields
are dropped, so ``t,"Q,1",2.5`` has the key ``"Q``.  Keys are taken verbatim:
case, spaces and Unicode are significant.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import field_list, is_blank, parse_decimal

HEADER_TOKEN = "neigh_id"


def event_key(value: Column) -> Column:
    """Field 1 of an event line; null for a null line or fewer than two fields."""
    parts = field_list(value, 4)
    return F.when(F.size(parts) >= 2, F.get(parts, 1))


def event_price(value: Column) -> Column:
    """Field 2 of an event line read as a double; null when missing or unreadable."""
    return parse_decimal(F.get(field_list(value, 4), 2))


def with_event_fields(feed: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``neigh_key`` and ``price`` (each possibly null) to every row."""
    return feed.withColumn("neigh_key", event_key(F.col(value_col))).withColumn(
        "price", event_price(F.col(value_col))
    )


def _keep_or_fail(rows: DataFrame, usable: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return rows.where(usable)
    if on_error == "fail":
        check = F.when(usable, F.lit(True)).otherwise(F.raise_error(F.lit(f"message without {what}")))
        return rows.where(check)
    raise ValueError(f"unknown on_error policy: {on_error}")


def parse_event_keys(feed: DataFrame, value_col: str = "msg_value", on_error: str = "drop") -> DataFrame:
    """Rows that carry a key, with ``neigh_key`` added; copies are kept.

    ``on_error='drop'`` leaves keyless messages out; ``'fail'`` raises on the
    first one.
    """
    rows = feed.withColumn("neigh_key", event_key(F.col(value_col)))
    return _keep_or_fail(rows, F.col("neigh_key").isNotNull(), on_error, "a key")


def parse_event_prices(feed: DataFrame, value_col: str = "msg_value", on_error: str = "drop") -> DataFrame:
    """Rows that carry both a key and a price, with ``neigh_key`` and ``price`` added."""
    rows = with_event_fields(feed, value_col)
    return _keep_or_fail(
        rows, F.col("neigh_key").isNotNull() & F.col("price").isNotNull(), on_error, "a key and a price"
    )


def drop_header(lines: DataFrame, token: str = HEADER_TOKEN) -> DataFrame:
    """Drop every line that contains ``token`` anywhere (repeated headers too)."""
    return lines.where(~F.col("line").contains(token))


def listing_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a training line; ``ok`` is false for a malformed line."""
    parts = field_list(line, 7)
    price = parse_decimal(F.get(parts, 4))
    label = parse_decimal(F.get(parts, 5))
    ok = (F.size(parts) >= 6) & price.isNotNull() & label.isNotNull()
    return {
        "ok": F.coalesce(ok, F.lit(False)),
        "neigh_key": F.get(parts, 0),
        "listing_id": F.get(parts, 1),
        "price": price,
        "label": label,
    }


def parse_listings(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Well-formed training lines as ``line_id, source_file, neigh_key, listing_id, price, label``.

    Header lines are dropped first.  ``on_error='drop'`` leaves malformed lines
    out; ``'fail'`` raises on the first one.
    """
    fields = listing_fields(F.col("line"))
    parsed = drop_header(lines).select(
        "line_id", "source_file", "line", *[c.alias(n) for n, c in fields.items()]
    )
    if on_error == "fail":
        parsed = parsed.withColumn(
            "ok",
            F.when(F.col("ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed listing line "), F.col("line_id").cast("string")))
            ),
        )
    elif on_error != "drop":
        raise ValueError(f"unknown on_error policy: {on_error}")
    return parsed.where("ok").select(
        "line_id", "source_file", "neigh_key", "listing_id", "price", "label"
    )


def classify_listing_lines(lines: DataFrame, dictionary: DataFrame, key: str = "neigh_key") -> DataFrame:
    """Give every line exactly one class: header, blank, malformed, unknown_key or good."""
    fields = listing_fields(F.col("line"))
    known = dictionary.select(F.col(key).alias("_known_key")).distinct()
    typed = lines.select("line_id", "source_file", "line", fields["ok"].alias("ok"), fields["neigh_key"].alias("_key"))
    joined = typed.join(known, typed["_key"] == known["_known_key"], "left")
    cls = (
        F.when(F.col("line").contains(HEADER_TOKEN), "header")
        .when(is_blank(F.col("line")), "blank")
        .when(~F.col("ok"), "malformed")
        .when(F.col("_known_key").isNull(), "unknown_key")
        .otherwise("good")
    )
    return joined.select("line_id", "source_file", "line", cls.alias("line_class"))


LINE_CLASSES = ["header", "blank", "malformed", "unknown_key", "good"]


def validate_listing_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per source_file: n_lines and one count per line class (one aggregation)."""
    classes = classify_listing_lines(lines, dictionary)
    counts = [
        F.sum(F.when(F.col("line_class") == c, 1).otherwise(0)).cast("bigint").alias(f"n_{c}")
        for c in LINE_CLASSES
    ]
    return classes.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"), *counts)


QUARANTINE_REASONS = ["null_value", "no_key", "bad_price", "unknown_key"]


def split_usable_events(
    feed: DataFrame, dictionary: DataFrame, key: str = "neigh_key"
) -> tuple[DataFrame, DataFrame]:
    """Split messages into (usable, quarantined-with-reason).

    The reason is the first that applies: null_value, no_key, bad_price,
    unknown_key.  Usable rows carry ``neigh_key``, ``code`` and ``price``.
    The dictionary is a lookup table.
    """
    known = dictionary.select(F.col(key).alias("_dict_key"), "code")
    rows = with_event_fields(feed)
    joined = rows.join(known, rows["neigh_key"] == known["_dict_key"], "left")
    reason = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(F.col("neigh_key").isNull(), "no_key")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("code").isNull(), "unknown_key")
    )
    tagged = joined.withColumn("reason", reason).drop("_dict_key")
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).drop("code")
    return usable, quarantined


def _plain_key(key: Column) -> Column:
    """A key without white space at its ends, with the letters a-z in upper case."""
    return F.translate(F.btrim(key, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)


def repair_keys(quarantined: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Quarantined messages whose unknown key is a dictionary key but for case and outer white space.

    Adds ``raw_key`` (as sent), ``neigh_key`` (the dictionary's) and ``price``.  A key
    that fits several dictionary keys is not repaired, as either could be meant.
    """
    known = (
        dictionary.groupBy(_plain_key(F.col("neigh_key")).alias("_plain"))
        .agg(F.min("neigh_key").alias("_meant"), F.max("neigh_key").alias("_last"))
        .where("_meant = _last")
    )
    unknown = with_event_fields(quarantined.where("reason = 'unknown_key'")).withColumnRenamed("neigh_key", "raw_key")
    joined = unknown.join(known, _plain_key(F.col("raw_key")) == F.col("_plain"))
    return joined.withColumnRenamed("_meant", "neigh_key").drop("_plain", "_last")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines whose exact text occurs more than once, with where they occur.

    Only well-formed lines count, as only they reach the training.  Partial aggregation keeps a very common line from
    landing whole in one task.
    """
    return (
        drop_header(lines)
        .where(listing_fields(F.col("line"))["ok"])
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("n_copies") > 1)
    )
