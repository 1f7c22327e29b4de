"""Find credentials in texts and tell live-looking ones from copied examples.

Base patterns (assignments, access keys, long hex strings) are always reported.
Other mixed strings that look random are candidates only: each is counted
across the corpus by the documents and the owners it appears under.  A
string found in a few documents of a single owner looks like that owner's
credential and is reported; one that several owners share, or that one owner
repeats in many documents, is a copied example and is not.
Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.stage import text_of, written

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIXED = r"[A-Za-z0-9+/_-]{24,}"

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "mixed")
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
#: Code points a block when a text is taken apart for masking.
BLOCK = 1000


def _running(items: Column, merge: Callable[[Column, Column], Column], back: bool = False) -> Column:
    """Merge each item with all before it (after it if ``back``).

    Every step merges items twice as far apart as the last one, so n items take
    n log n merges.  ``merge`` gets null beyond the ends of the array.
    """
    sign = -1 if back else 1

    def step(held: Column, apart: Column) -> Column:
        merged = F.transform(held, lambda x, i: merge(x, F.get(held, i - apart * sign)))
        return F.when(apart < F.size(held), merged).otherwise(held)

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), items, step)


def _found(text: Column, pattern: str, rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    span = lambda start, end, value: F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), value.alias("value"))
    lengths = F.transform(
        F.filter(steps, lambda x: x["hit"].isNotNull()),
        lambda x: span(F.lit(0), F.char_length(x["gap"]) + F.char_length(x["hit"]), x["hit"]),
    )
    ends = _running(lengths, lambda x, before: span(F.lit(0), x["end"] + F.coalesce(before["end"], F.lit(0)), x["value"]))
    spans = F.transform(ends, lambda x: span(x["end"] - F.char_length(x["value"]), x["end"], x["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> list[Column]:
    """The spans of each base kind, failing matches dropped."""
    assigned = F.filter(
        _found(text, ASSIGNED, 0), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= 8
    )
    return [assigned, _found(text, ACCESS_KEY, 1), _found(text, HEX, 2)]


def _random_looking(text: Column) -> Column:
    """Candidates: long runs that mix digits, small and capital letters."""
    return F.filter(
        _found(text, MIXED, 3),
        lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"),
    )


def _without_overlaps(base: Column, mixed: Column) -> Column:
    """All base spans and the candidates that overlap none of them, in order."""
    is_base = lambda s: s["rank"] < 3
    state = lambda span, reach, ahead: F.struct(span.alias("span"), reach.alias("reach"), ahead.alias("ahead"))
    sides = F.transform(
        F.array_sort(F.concat(base, mixed)), lambda s: state(s, F.when(is_base(s), s["end"]), F.when(is_base(s), s["start"]))
    )
    sides = _running(sides, lambda x, o: state(x["span"], F.greatest(x["reach"], o["reach"]), x["ahead"]))
    sides = _running(sides, lambda x, o: state(x["span"], x["reach"], F.least(x["ahead"], o["ahead"])), back=True)
    clear = lambda x: (F.coalesce(x["reach"], F.lit(0)) <= x["span"]["start"]) & (F.coalesce(x["ahead"], x["span"]["end"]) >= x["span"]["end"])
    kept = F.transform(F.filter(sides, lambda x: is_base(x["span"]) | clear(x)), lambda x: x["span"])
    return F.when(F.size(mixed) > 0, kept).otherwise(base)


def _credential(span: Column) -> Column:
    """The secret itself, the same however it is assigned; closing dots and padding do not count."""
    bare = F.when(span["rank"] == 0, F.regexp_extract(span["value"], ASSIGNED, 2)).otherwise(span["value"])
    return F.regexp_replace(bare, "[.=]+$", "")


def _listed(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_secrets(
    docs: DataFrame, id: str = "doc_id", text: str = "text", owner: str = "source", most_documents: int = 10
) -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    Columns: the id, n_assign, n_access, n_hex, base_sha256 (digest of the base
    spans' list), spans (all spans as ``kind:start:end``), n_live (spans whose
    credential occurs under one owner only, in ``most_documents`` documents or
    fewer), n_shared (the other spans) and found (the spans as structs).  A null
    owner counts as one owner, and each input row as one document.
    """
    content = text_of(text)
    scanned = docs.select(
        F.col(id),
        F.col(owner).alias("_owner"),
        *[s.alias(f"_{k}") for k, s in zip(KINDS, base_spans(content))],
        _random_looking(content).alias("_mixed"),
    )
    base = F.array_sort(F.concat("_assign", "_access", "_hex"))
    scanned = written(
        scanned.withColumn("_base", base).select(
            id,
            "_owner",
            F.monotonically_increasing_id().alias("_row"),
            *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in KINDS[:3]],
            F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"),
            _without_overlaps(F.col("_base"), F.col("_mixed")).alias("_all"),
        ),
        "secret-candidates",
    )
    found = scanned.select("_row", "_owner", F.explode("_all").alias("span")).withColumn("_hash", F.sha2(_credential(F.col("span")), 256))
    per_owner = found.groupBy("_hash", "_owner", "_row").agg(F.lit(1).alias("one")).groupBy("_hash", "_owner").agg(F.count("one").alias("documents"))
    owners = written(
        per_owner.groupBy(F.col("_hash").alias("_value")).agg(F.count(F.lit(1)).alias("_owners"), F.sum("documents").alias("_documents")),
        "secret-owners",
    )
    live = (F.col("_owners") == 1) & (F.col("_documents") <= most_documents)
    judged = (
        found.join(owners, F.col("_hash") == F.col("_value"))
        .where((F.col("span.rank") < 3) | live)
        .groupBy(F.col("_row").alias("_at"))
        .agg(
            F.array_sort(F.collect_list("span")).alias("_found"),
            F.count_if(live).alias("_live"),
            F.count_if(~live).alias("_shared"),
        )
    )
    spans = F.coalesce("_found", F.array().cast(SPAN))
    return scanned.join(judged, F.col("_row") == F.col("_at"), "left").select(
        id, "n_assign", "n_access", "n_hex", "base_sha256",
        _listed(spans).alias("spans"),
        F.coalesce("_live", F.lit(0)).alias("n_live"),
        F.coalesce("_shared", F.lit(0)).alias("n_shared"),
        spans.alias("found"),
    )


def _piece(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text given in blocks of ``BLOCK``; only blocks at the ends are searched."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    block = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
    return F.when(first == last, F.substring(block(first), start % BLOCK + 1, end - start)).otherwise(
        F.concat(
            F.substring(block(first), start % BLOCK + 1, F.lit(BLOCK)),
            F.array_join(F.slice(blocks, first + 2, last - first - 1), ""),
            F.substring(block(last), F.lit(1), end % BLOCK),
        )
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span replaced by ``mask``; overlapping spans share one."""
    gap = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"])),
        F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text))),
        gap,
    )
    gaps = F.filter(_running(gaps, lambda x, before: gap(F.greatest(x["start"], before["start"]), x["end"])), lambda g: g["start"] <= g["end"])
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    # A list of one item holds the blocks, so that they are cut once and not for each gap.
    whole = F.array(F.struct(blocks.alias("blocks"), gaps.alias("gaps")))
    masked = F.transform(whole, lambda w: F.array_join(F.transform(w["gaps"], lambda g: _piece(w["blocks"], g["start"], g["end"])), mask))
    return F.get(masked, F.lit(0))


def without_secrets(
    docs: DataFrame, mask: str = "[secret]", id: str = "doc_id", text: str = "text", owner: str = "source"
) -> DataFrame:
    """``docs`` with every secret masked in its text; texts without one are untouched.

    Rows that repeat an id are told apart by their texts.
    """
    key = F.xxhash64(F.lit(7), text)
    asked = docs.select(F.struct(F.col(id).alias("id"), key.alias("key")).alias("who"), F.col(text).alias("text"), F.col(owner).alias("owner"))
    scanned = scan_secrets(asked, "who", "text", "owner").where(F.size("found") > 0)
    spans = scanned.groupBy(F.col("who.id").alias("at"), F.col("who.key").alias("text_key")).agg(F.first("found").alias("spans"))
    # The table's own columns travel in a struct, so none can clash with these.
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), key.alias("key"))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("at")) & (F.col("key") == F.col("text_key")), "left")
    own = F.col("row").getField(text)
    clean = F.when(F.col("spans").isNotNull(), mask_spans(own, F.col("spans"), mask)).otherwise(own)
    return joined.select(*[(clean if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])
