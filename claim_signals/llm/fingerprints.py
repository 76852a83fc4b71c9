"""Fingerprints of texts whose likeness follows the edit distance.

A walk reads a text character by character. After every step a random bit,
shared by all texts and drawn for the step and the character, says whether to
go on to the next character or to read the same one again. Walks over two texts
fall back into step soon after an edit, so that edits become differing steps
(Hamming distance). The fingerprint keeps what was read at sampled steps:
``SAMPLES`` in each range from one power of two to the next.

Texts that may be alike are found by bands of samples; the likeness over all
samples then verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.batches import stretches
from claim_signals.functions.graph import components
from claim_signals.llm.words import mix
from claim_signals.sources.tables import stored

SAMPLES = 32
BANDS, BAND_WIDTH = 8, 4
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ-_"
BLOCK_CHARS, BLOCK_TEXTS = 16_000_000, 8192
BLOCK_PRINTS = 500  # of one band, compared at once with as many others

_FIRST = SAMPLES.bit_length()  # every step before this power of two is kept


def _sampled_steps(octaves: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The sampled steps in order, and how many steps each stands for."""
    random = np.random.default_rng(7)
    steps, weights = [np.arange(2**_FIRST)], [np.ones(2**_FIRST)]
    for o in range(_FIRST, octaves):
        width = 2**o // SAMPLES
        steps.append(2**o + width * np.arange(SAMPLES) + random.integers(0, width, SAMPLES))
        weights.append(np.full(SAMPLES, float(width)))
    return np.concatenate(steps), np.concatenate(weights)


STEPS, WEIGHTS = _sampled_steps()
_SYMBOLS = np.frombuffer(ALPHABET.encode(), np.uint8)


def fingerprints(texts: Sequence[str]) -> list[str]:
    """The fingerprint of each text; that of an empty text is empty, equal texts have equal ones."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    points = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = (points * np.uint32(2654435761) >> np.uint32(26)).astype(np.uint8)
    del points
    ends = np.cumsum(lengths)
    at, rows = ends - lengths, np.arange(len(order))
    keep = lengths > 0
    at, ends, rows = at[keep], ends[keep], rows[keep]
    kept = np.zeros((len(order), int(np.searchsorted(STEPS, 64 + 3 * lengths.max(initial=0)))), np.uint8)
    step, sample = 0, 0
    while len(at):
        ahead = 64 if len(at) > 64 else 512
        advance = mix(np.arange(step, step + ahead, dtype=np.uint64) + np.uint64(1 << 40))[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
        advance = advance.astype(np.int64)
        for row in advance:
            read = codes.take(at, mode="clip")
            if step == STEPS[sample]:
                if sample == kept.shape[1]:
                    kept = np.pad(kept, ((0, 0), (0, SAMPLES)))
                kept[rows, sample] = np.where(at < ends, _SYMBOLS[read], 0)
                sample += 1
            at += row.take(read)
            step += 1
        alive = at < ends
        at, ends, rows = at[alive], ends[alive], rows[alive]
    found = [""] * len(order)
    for i, line in zip(order, kept):
        found[i] = line.tobytes().rstrip(b"\0").decode()
    return found


def likeness(one: str, other: str) -> float:
    """Share of the steps at which two walks read the same, estimated from the samples: 1 for equal texts.

    Steps after the end of one walk count as different; two empty texts are alike.
    """
    most = max(len(one), len(other))
    if not most:
        return 1.0
    a, b = (np.frombuffer(x.encode().ljust(most, b"\0"), np.uint8) for x in (one, other))
    weights = WEIGHTS[:most]
    return float(weights[a == b].sum() / weights.sum())


def bands(fingerprint: str) -> list[int]:
    """Hashes of groups of ``BAND_WIDTH`` samples, ``BANDS`` from each of the last two full ranges of steps.

    Texts are worth comparing if they share one. A fingerprint that does not
    fill a range is taken as if it went on with blanks; an empty one has none.
    """
    read, found = np.frombuffer(fingerprint.encode().ljust(SAMPLES if fingerprint else 0, b"\0"), np.uint8).astype(np.uint64), []
    shifts = np.arange(BAND_WIDTH, dtype=np.uint64) * np.uint64(8)
    for last in {len(read) // SAMPLES * SAMPLES, len(read) // SAMPLES * SAMPLES - SAMPLES} - {0, -SAMPLES}:
        picks = np.random.default_rng(last).integers(last - SAMPLES, last, (BANDS, BAND_WIDTH))
        packed = (read[picks] << shifts).sum(axis=1, dtype=np.uint64)
        found += mix(packed + (np.arange(BANDS, dtype=np.uint64) + np.uint64(last) << np.uint64(32))).view(np.int64).tolist()
    return found


def _compared(rows: pa.Table, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For rows of one band and two blocks: how many texts each is linked with, and links that join all that are linked.

    A pair counts only in the smallest band that it shares, and one of the same block only where no other block is.
    """
    prints, block, copies = rows.column("fingerprint").to_pylist(), rows.column("block").to_numpy(), rows.column("copies").to_numpy()
    lengths = np.array([len(p) for p in prints])
    read = np.frombuffer(b"".join(p.encode().ljust(lengths.max(), b"\0") for p in prints), np.uint8).reshape(len(prints), -1)
    shared = np.array([np.resize(b, 2 * BANDS) for b in rows.column("bands").to_pylist()])
    weights, band, across = WEIGHTS[: lengths.max()], rows.column("band")[0].as_py(), rows.column("one")[0].as_py() != rows.column("other")[0].as_py()
    upto = np.concatenate(([0], np.cumsum(weights)))
    counts, joined, links = np.zeros(len(prints), np.int64), np.arange(len(prints)), []
    for i in range(len(prints) - 1):
        whole = upto[np.maximum(lengths[i + 1 :], lengths[i])]
        alike = (read[i + 1 :] == read[i]) @ weights - (upto[-1] - whole)  # without the steps after both ends
        first = np.where(np.isin(shared[i + 1 :], shared[i]), shared[i + 1 :], np.iinfo(np.int64).max).min(axis=1)
        near = i + 1 + np.flatnonzero((alike >= least * whole) & (first == band) & ((block[i + 1 :] != block[i]) | (not across)))
        counts[i] += copies[near].sum()
        counts[near] += copies[i]
        for j in near:
            if joined[j] != joined[i]:
                links.append((i, j))
                joined[joined == joined[j]] = joined[i]
    return counts, links


def with_near_copies(prints: DataFrame, least: float = 0.5, key: str = "doc_id") -> DataFrame:
    """``prints``, which has a ``fingerprint`` column, with the class of every row.

    Links rows that share a band and whose fingerprints have a likeness of ``least``.
    Further columns: ``component_id`` (smallest key of the class) and ``n_links``
    (other rows that this one is linked with directly). ``prints`` should stand
    in a written table, as it is read several times.
    """
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bands", pa.array([bands(p) for p in batch.column("fingerprint").to_pylist()], pa.list_(pa.int64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in stretches(batches, place):
            counts, links = _compared(rows, least)
            node, some = rows.column("node").combine_chunks(), np.flatnonzero(counts)
            a, b = (node.take(pa.array([pair[side] for pair in links], pa.int64())) for side in (0, 1))
            yield pa.record_batch([pa.concat_arrays([a, node.take(pa.array(some))]), pa.concat_arrays([b, pa.nulls(len(some), pa.int64())]),
                                   pa.array(np.concatenate((np.zeros(len(links), np.int64), counts[some])))], names=["a", "b", "n"])

    place = ["band", "one", "other"]
    distinct = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct")
    banded = distinct.mapInArrow(band, "fingerprint string, copies long, node long, bands array<long>").withColumn("band", F.explode(F.array_distinct("bands")))
    banded = stored(banded, "banded")
    full = banded.groupBy("band").count().where("count > 1").select("band", F.ceil(F.col("count") / BLOCK_PRINTS).cast("int").alias("blocks"))
    dealt = banded.join(full, "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
    met = met.select(*place, "block", "node", "copies", "fingerprint", "bands").repartition(*place).sortWithinPartitions(*place)
    found = stored(met.mapInArrow(compare, "a long, b long, n long"), "links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = distinct.join(counts, "node", "left").join(components(found.where("b is not null").select("a", "b")), "node", "left")
    groups = groups.select("fingerprint", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group"))
    groups = stored(groups, "groups")
    least_keys = prints.groupBy("fingerprint").agg(F.min(key).alias("least")).join(groups, "fingerprint").groupBy("group").agg(F.min("least").alias("component_id"))
    classes = groups.join(least_keys, "group").select("fingerprint", "component_id", "n_links")
    return prints.join(classes, "fingerprint").select(*prints.columns, "component_id", "n_links")


def near_copies(documents: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document, linking texts that share a band and whose fingerprints have a likeness of ``least``.

    Columns: the key, ``component_id`` (smallest key of the class) and
    ``n_links`` (other documents that this one is linked with directly).

    Null and empty texts are alike, and like no others. Rows that repeat a key
    are texts of their own. Other columns are ignored; an empty table gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.record_batch([part.column(0), pa.array(fingerprints([t or "" for t in part.column(1).to_pylist()]), pa.string())], names=["id", "fingerprint"])

    id_type = documents.schema[key].dataType.simpleString()
    prints = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(read, f"id {id_type}, fingerprint string")
    return with_near_copies(stored(prints, "fingerprints"), least, "id").select(F.col("id").alias(key), "component_id", "n_links")


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many characters from the start of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _neighbourhoods(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Documents dealt out to ranges of descending keys; each range also holds the row that follows its last, marked ``borrowed``."""
    spark = documents.sparkSession
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("place"))
    rows = rows.withColumn("about", F.col("place").cast("double"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.select("about").approxQuantile("about", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    dealt = Bucketizer(splits=[-float("inf"), *sorted(set(edges)), float("inf")], inputCol="about", outputCol="range").transform(rows) if edges else rows.withColumn("range", F.lit(0.0))
    heads = sorted((r["range"], r["head"]) for r in dealt.groupBy("range").agg(F.max("place").alias("head")).collect())  # one per range
    lend = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    held = dealt.select("key", "text", "place", "range", F.lit(False).alias("borrowed"))
    if not lend:
        return held
    target = F.element_at(F.create_map(*[F.lit(x) for pair in lend.items() for x in pair]), F.col("place"))
    lent = dealt.where(F.col("place").isin(list(lend))).select("key", "text", "place", target.alias("range"), F.lit(True).alias("borrowed"))
    return held.unionByName(lent)


def edited_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last half comes from the next document.

    The next document is that with the next smaller key; the last is followed
    by the first. Columns: the key, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited copy's and to the next document's fingerprint) and
    ``shared_bands`` (of the document and its edited copy).

    A null text is empty. Documents without a key come last; rows that repeat a
    key follow each other in the order of their texts. Other columns are
    ignored; an empty table gives no rows.
    """
    import hashlib

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # (key, text, range, borrowed), each before the one that follows it
        chars = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, chars
            pairs = [(a, b) for a, b in zip(held, held[1:]) if a[2] == b[2] and not a[3]]
            if pairs:
                edited = [half_replaced(a[1], b[1]) for a, b in pairs]
                own = fingerprints([x[1] for x in held])
                prints = {id(x): f for x, f in zip(held, own)}
                changed = fingerprints(edited)
                yield pa.record_batch({
                    key: pa.array([a[0] for a, _ in pairs], key_type),
                    "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": [prints[id(a)] for a, _ in pairs],
                    "edited_fingerprint": changed,
                    "near_edited": [likeness(prints[id(a)], c) for (a, _), c in zip(pairs, changed)],
                    "near_next": [likeness(prints[id(a)], prints[id(b)]) for a, b in pairs],
                    "shared_bands": pa.array([len(set(bands(prints[id(a)])) & set(bands(c))) for (a, _), c in zip(pairs, changed)], pa.int32()),
                })
            held, chars = held[-1:], 0

        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for i in range(0, batch.num_rows, 500):
                new = list(zip(*(c.slice(i, 500).to_pylist() for c in batch.columns)))
                held += new
                chars += sum(len(x[1]) for x in new)
                if chars > BLOCK_CHARS or len(held) > BLOCK_TEXTS:
                    yield from flush()
        yield from flush()

    near = _neighbourhoods(documents, key, text).repartition("range").sortWithinPartitions("range", "borrowed", F.desc("place"), "text")
    id_type = documents.schema[key].dataType.simpleString()
    return near.select("key", "text", "range", "borrowed").mapInArrow(
        compare, f"`{key}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, shared_bands int")
