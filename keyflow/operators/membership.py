"""One-hash Bloom filters over allow-lists, and tagging of keyed messages.

A filter is a small table ``list_id, word, bits``: bit ``b`` of the filter
lives in word ``b div 64`` at position ``b mod 64``.  With the default 60 bits
every list has a single word.  Filters are built by an aggregation over the
allow-list table, are immutable values (lists never accumulate into each
other) and are joined to messages on ``word`` as a broadcast lookup.

The verdict depends on the key's bucket alone: ``PASS`` when its bit is set,
``BLOCKED`` otherwise.  Members always pass; other keys sharing a bucket with
a member pass too (false positives).  Nothing is dropped by tagging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.hashing import bloom_bucket, java_string_hash, java_string_hash_batched

KEY = "neigh_key"
NUM_BITS = 60


def _word_and_bit(bucket: Column) -> tuple[Column, Column]:
    return F.shiftright(bucket, 6), F.pmod(bucket, F.lit(64))


def bloom_filters(
    allow_lists: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash,
    key: str = KEY,
    list_col: str = "list_id",
) -> DataFrame:
    """Build one filter per list: ``list_id, word, bits, n_keys``.

    ``n_keys`` counts distinct keys on the list (exact text).  Repeated list
    rows change nothing, because OR-ing a bit twice is idempotent.  Allow-lists
    are small, so the SQL form of the hash is used here (no Python round
    trip); messages are hashed with the batched form, which gives the same
    values.
    """
    bucketed = allow_lists.select(list_col, key, bloom_bucket(F.col(key), num_bits, hash_fn).alias("_bucket"))
    word, bit = _word_and_bit(F.col("_bucket"))
    keyed = bucketed.select(list_col, key, word.alias("word"), bit.alias("bit"))
    words = keyed.groupBy(list_col, "word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits")
    )
    sizes = keyed.groupBy(list_col).agg(F.count_distinct(key).alias("n_keys"))
    return words.join(sizes, list_col)


def bloom_build(
    allow_lists: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash,
    key: str = KEY,
) -> DataFrame:
    """Single-word filters (``num_bits <= 64``): ``list_id, n_keys, bits``."""
    if num_bits > 64:
        raise ValueError("bloom_build returns one word per list; use bloom_filters for more bits")
    return bloom_filters(allow_lists, num_bits, hash_fn, key).select("list_id", "n_keys", "bits")


def with_bucket(
    rows: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
    key: str = KEY,
) -> DataFrame:
    """Add the key's ``bucket``."""
    return rows.withColumn("bucket", bloom_bucket(F.col(key), num_bits, hash_fn))


def _verdict(bits: Column, bucket: Column) -> Column:
    _, bit = _word_and_bit(bucket)
    is_set = F.call_function("shiftright", F.coalesce(bits, F.lit(0).cast("bigint")), bit).bitwiseAND(F.lit(1)) == 1
    return F.when(is_set, F.lit("PASS")).otherwise(F.lit("BLOCKED"))


def bloom_tag(
    rows: DataFrame,
    filters: DataFrame,
    list_id: int,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
    key: str = KEY,
) -> DataFrame:
    """Add ``bucket`` and ``verdict`` for one list's filter; keeps every row.

    The filter side holds at most ``ceil(num_bits / 64)`` rows, so it is
    always broadcast.  Works on tables and streams alike.
    """
    words = filters.where(F.col("list_id") == list_id).select(
        F.col("word").alias("_word"), F.col("bits").alias("_bits")
    )
    tagged = with_bucket(rows, num_bits, hash_fn, key)
    tagged = tagged.withColumn("_word_of", _word_and_bit(F.col("bucket"))[0])
    joined = tagged.join(F.broadcast(words), F.col("_word_of") == F.col("_word"), "left")
    return joined.withColumn("verdict", _verdict(F.col("_bits"), F.col("bucket"))).drop(
        "_word_of", "_word", "_bits"
    )


def bloom_pass_only(rows: DataFrame, filters: DataFrame, list_id: int, **kw) -> DataFrame:
    """Keep only rows whose key passes the list's filter (false positives included)."""
    return bloom_tag(rows, filters, list_id, **kw).where(F.col("verdict") == "PASS").drop("verdict")


def allow_list_exact(
    rows: DataFrame,
    filters: DataFrame,
    allow_lists: DataFrame,
    list_id: int,
    key: str = KEY,
    **kw,
) -> DataFrame:
    """Rows whose key is stored on the list and passes its filter.

    A stored key always passes the filter, so the semi-join comes first: only
    its rows are hashed, and false positives never arise.  Repeated list rows never repeat messages (semi-join).
    """
    members = allow_lists.where(F.col("list_id") == list_id).select(key).distinct()
    return bloom_pass_only(rows.join(members, key, "left_semi"), filters, list_id, key=key, **kw)


def set_buckets(filters: DataFrame) -> DataFrame:
    """(list_id, bucket) for every bit that is set."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("bit_get", F.col("bits"), i) == 1)
    return filters.select("list_id", F.explode(bits).alias("_bit"), "word").select("list_id", (F.col("word") * 64 + F.col("_bit")).alias("bucket"))


def bloom_false_positives(
    key_counts: DataFrame,
    filters: DataFrame,
    allow_lists: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
    key: str = KEY,
) -> DataFrame:
    """Per list, keys that pass its filter without being stored on it.

    Keys (one row each) meet only the lists that have their bucket set.
    """
    passing = with_bucket(key_counts, num_bits, hash_fn, key).join(set_buckets(filters), "bucket")
    return passing.join(allow_lists.select("list_id", key).distinct(), ["list_id", key], "left_anti")


def _counts_by_bucket(key_counts: DataFrame, num_bits: int, hash_fn: Callable[[Column], Column], key: str) -> DataFrame:
    """Messages (sum of ``n``) and keys of each bucket: ``num_bits`` rows at most."""
    return with_bucket(key_counts, num_bits, hash_fn, key).groupBy("bucket").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_keys")
    )


def bloom_verdict_counts(
    key_counts: DataFrame,
    filters: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
    key: str = KEY,
) -> DataFrame:
    """Per list and verdict: messages (sum of ``n``) and distinct keys.

    Keys are counted by bucket before they meet the lists.
    """
    lists = filters.select("list_id").distinct().select("list_id", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1))).alias("bucket"))
    passing = set_buckets(filters).withColumn("_set", F.lit(True))
    verdict = F.when(F.col("_set"), F.lit("PASS")).otherwise(F.lit("BLOCKED")).alias("verdict")
    met = lists.join(passing, ["list_id", "bucket"], "left").join(_counts_by_bucket(key_counts, num_bits, hash_fn, key), "bucket")
    return met.groupBy("list_id", verdict).agg(
        F.sum("n_messages").cast("bigint").alias("n_messages"), F.sum("n_keys").cast("bigint").alias("n_keys")
    )


def salted_hash(salt: str) -> Callable[[Column], Column]:
    """A hash layer independent of the others: the first 32 bits of md5(salt:key)."""

    def layer(key_col: Column) -> Column:
        digest = F.conv(F.substring(F.md5(F.concat(F.lit(salt + ":"), key_col)), 1, 8), 16, 10)
        unsigned = digest.cast("bigint")
        return F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned).cast("int")

    return layer


def layer_hashes(layers: int) -> list[Callable[[Column], Column]]:
    """Layer 0 is the Java string hash; further layers are salted md5 hashes."""
    return [java_string_hash_batched] + [salted_hash(f"layer{i}") for i in range(1, layers)]


def layered_tag(
    rows: DataFrame,
    allow_lists: DataFrame,
    list_id: int,
    layers: int = 3,
    num_bits: int = NUM_BITS,
    key: str = KEY,
) -> DataFrame:
    """Tag rows with a layered filter: every independent layer must pass.

    Adds ``layers_passed`` and ``verdict``.  Members pass every layer, so they
    are never blocked; a non-member passes only if it collides in all layers.
    """
    members = allow_lists.where(F.col("list_id") == list_id)
    out = rows
    passed = []
    for i, fn in enumerate(layer_hashes(layers)):
        flt = bloom_filters(members, num_bits, fn, key)
        out = bloom_tag(out, flt, list_id, num_bits, fn, key)
        out = out.withColumnRenamed("verdict", f"_v{i}").withColumnRenamed("bucket", f"_b{i}")
        passed.append((F.col(f"_v{i}") == "PASS").cast("int"))
    total = passed[0]
    for p in passed[1:]:
        total = total + p
    out = out.withColumn("layers_passed", total).withColumn(
        "verdict", F.when(F.col("layers_passed") == layers, "PASS").otherwise("BLOCKED")
    )
    return out.drop(*[f"_v{i}" for i in range(layers)], *[f"_b{i}" for i in range(layers)])


def bloom_fill_report(
    key_counts: DataFrame,
    filters: DataFrame,
    allow_lists: DataFrame,
    num_bits: int = NUM_BITS,
    hash_fn: Callable[[Column], Column] = java_string_hash_batched,
    key: str = KEY,
) -> DataFrame:
    """Per list: how full its filter is and how often non-members pass.

    ``fill_ratio`` (bits set / bits) is the expected false-positive rate of a
    one-hash filter; ``observed_fp_rate`` is the share of the streamed keys not
    on the list that pass it.  Keys are pre-aggregated, so the cost does not
    grow with the message count beyond the first aggregation.
    """
    buckets = _counts_by_bucket(key_counts, num_bits, hash_fn, key)
    seen = buckets.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).scalar()
    passing = set_buckets(filters).join(buckets, "bucket").groupBy("list_id").agg(F.sum("n_keys").alias("_passing"))
    members = key_counts.select(key).join(allow_lists.select("list_id", key).distinct(), key)
    members = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("_members"))
    observed = filters.select("list_id").distinct().join(passing, "list_id", "left").join(members, "list_id", "left")
    # Stored keys always pass, so what passes beside them are false positives.
    own = F.coalesce("_members", F.lit(0))
    observed = observed.select(
        "list_id", (seen - own).alias("n_other_keys"), (F.coalesce("_passing", F.lit(0)) - own).alias("n_false_positive_keys")
    )
    fill = filters.groupBy("list_id").agg(
        F.max("n_keys").alias("n_keys"), F.sum(F.bit_count("bits")).cast("int").alias("bits_set")
    )
    return fill.join(observed, "list_id", "left").select(
        "list_id",
        "n_keys",
        "bits_set",
        (F.col("bits_set") / F.lit(float(num_bits))).alias("fill_ratio"),
        F.coalesce("n_other_keys", F.lit(0)).cast("bigint").alias("n_other_keys"),
        F.coalesce("n_false_positive_keys", F.lit(0)).cast("bigint").alias("n_false_positive_keys"),
        F.try_divide("n_false_positive_keys", "n_other_keys").alias("observed_fp_rate"),
    )
