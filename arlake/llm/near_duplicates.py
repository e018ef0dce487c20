"""Near-duplicate texts by weighted MinHash over the multiset of word shingles.

A shingle is five consecutive words, lower-cased, its weight the number of
times the text repeats it. Similarity is the multiset overlap: the sum of the
smaller weights over the sum of the larger ones.

Signatures come from Poisson processes. Every shingle owns one process over
time and weight; a text sees the points below its weights, deals them to the
signature's components at random, and keeps the earliest of each. Two texts
agree in a component with a probability equal to their similarity. Weights are
cut into levels 0-1, 1-2, 2-4, 4-8 and so on with a process each, so a shingle
that occurs a thousand times costs eleven processes, and a text stops looking
at times by which all its components are filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arlake.llm.words import ALPHANUMERIC, Bytes, Rolling, hash_spans, mix, slices
from arlake.operators.graph import connected_components
from arlake.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 agrees in one of the bands with probability 0.9998.
BANDS, ROWS = 28, 6
COMPONENTS = BANDS * ROWS
#: Buckets of up to so many texts are compared pair by pair, larger ones in blocks.
SMALL_BUCKET = 32
#: Text in a block that one task compares with another.
BLOCK_BYTES = 1 << 19

_SHINGLE_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_TEXTS = 1 << 15
_FILTER_BITS = 1 << 25
_PAIRS_AT_ONCE = 1 << 22


def _weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) keys in order, text in the upper 16 bits, and their weights.

    A text of one to four words has one shingle of all its words.
    """
    raw = Bytes.of(texts, fold_case=True)
    words = raw.spans(ALPHANUMERIC)
    rolling = Rolling(hash_spans(raw.data, words.start, words.end), words)
    _, text, key = rolling.windows(SHINGLE_WORDS)
    keys = [(text.astype(np.uint64) << _SHINGLE_BITS) | (key & _LOW)]
    n_words = np.diff(words.first)
    for length in range(1, SHINGLE_WORDS):
        if (n_words == length).any():
            _, text, key = rolling.windows(length)
            short = n_words[text] == length
            keys.append((text[short].astype(np.uint64) << _SHINGLE_BITS) | (key[short] & _LOW))
    ordered = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    return ordered[first], np.diff(np.append(first, len(ordered)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def _signatures(key: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """Earliest time in each component, one row per text; infinite for a text without shingles."""
    text = (key >> _SHINGLE_BITS).astype(np.int64)
    total = np.bincount(text, weight, n_texts)
    signature = np.full(n_texts * COMPONENTS, np.inf)
    points = COMPONENTS * (np.log(COMPONENTS) + 4.0)
    open_texts = total > 0
    while open_texts.any():
        until = np.where(open_texts, points / np.maximum(total, 1), 0.0)
        low, high = 0, 1
        while True:
            here = np.flatnonzero((weight > low) & open_texts[text])
            if not len(here):
                break
            seed = mix((key[here] & _LOW) + np.uint64(high * 0x9E3779B97F4A7C15 % (1 << 64)))
            time, owner, limit, wide = np.zeros(len(here)), text[here], until[text[here]], weight[here]
            while len(seed):
                seed = mix(seed + _STEP)
                time = time - np.log(_uniform(seed)) / (high - low)
                live = time <= limit
                seed, time, owner, limit, wide = seed[live], time[live], owner[live], limit[live], wide[live]
                choice = mix(seed ^ _STEP)
                at = owner * COMPONENTS + (choice % np.uint64(COMPONENTS)).astype(np.int64)
                if high > 1:
                    below = low + (high - low) * _uniform(mix(choice)) <= wide
                    np.minimum.at(signature, at[below], time[below])
                else:
                    np.minimum.at(signature, at, time)
            low, high = high, 2 * high
        open_texts &= np.isinf(signature.reshape(n_texts, COMPONENTS)).any(axis=1)
        points *= 2
    return signature.reshape(n_texts, COMPONENTS)


def _fingerprints(key: np.ndarray, weight: np.ndarray, n_texts: int) -> list[bytes | None]:
    """128 bits that name the multiset of shingles; None for a text without words."""
    text = (key >> _SHINGLE_BITS).astype(np.int64)
    first = np.searchsorted(text, np.arange(n_texts))
    halves = np.zeros((n_texts, 2), np.uint64)
    for i, salt in enumerate((_STEP, ~_STEP)):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix((key & _LOW) * np.uint64(3) + salt) * mix(weight.astype(np.uint64) + salt), dtype=np.uint64)])
        halves[:, i] = total[np.append(first[1:], len(text))] - total[first]
    there = np.bincount(text, minlength=n_texts) > 0
    return [row.tobytes() if full else None for row, full in zip(halves, there, strict=True)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in (p for whole in slices(batch["text"]) for p in (whole.slice(i, _MAX_TEXTS) for i in range(0, len(whole), _MAX_TEXTS))):
            key, weight = _weighted_shingles(part)
            times = _signatures(key, weight, len(part)).view(np.uint64).reshape(len(part), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS)).copy()
            for row in range(ROWS):
                band = mix(band * _STEP + times[:, :, row])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(done, len(part)), batch["text_key"].slice(done, len(part)),
                pa.array(_fingerprints(key, weight, len(part)), pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), band.view(np.int64).ravel()),
            ], ["doc_id", "text_key", "node", "bands"])
            done += len(part)


def _total(key: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount((key >> _SHINGLE_BITS).astype(np.int64), weight, n_texts)


def _overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    (key_a, weight_a), (key_b, weight_b) = _weighted_shingles(left), _weighted_shingles(right)
    _, in_a, in_b = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
    shared = _total(key_a[in_a], np.minimum(weight_a[in_a], weight_b[in_b]), len(left))
    return shared / np.maximum(_total(key_a, weight_a, len(left)) + _total(key_b, weight_b, len(left)) - shared, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = np.concatenate([np.zeros(0), *(
            _overlaps(batch["text_a"].slice(i, 256), batch["text_b"].slice(i, 256)) for i in range(0, len(batch), 256))])
        yield batch.select(["a", "b"]).filter(pa.array(similar >= SIMILARITY))


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough.

    ``b`` may be in very many pairs, so its text is copied once for every
    thousand of them and the copies are dealt to different tasks.
    """
    copies = stored(pairs.groupBy("b").agg(F.ceil(F.count("*") / 1000).cast("int").alias("copies")), "centre-copies")
    spread = texts.toDF("b", "text_b").join(copies, "b").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    dealt = pairs.join(copies, "b").withColumn("copy", F.pmod(F.xxhash64("a"), "copies").cast("int"))
    return (dealt.join(texts.toDF("a", "text_a"), "a").join(spread.drop("copies"), ["b", "copy"])
            .select("a", "b", "text_a", "text_b").mapInArrow(_verify, pairs.select("a", "b").schema))


def likely_in(rows: DataFrame, wanted: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose key is in ``wanted``, and a few others; with ``left_anti``, the rest.

    A bitmap of hashed keys, at most four megabytes at any size of the tables,
    goes to every task, so that most other rows are gone before a join shuffles them.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS))
    per_part = 1 << 15  # bits in one value of bitmap_construct_agg
    bitmaps = (wanted.select(F.shiftright(bit, 15).alias("part"), (bit % per_part).alias("bit"))
               .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    at = bit % per_part
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1
    return rows.join(F.broadcast(bitmaps), (F.shiftright(bit, 15) == F.col("part")) & is_set, how)


def text_key(text: Column) -> Column:
    """A 64-bit key that, with the document's id, tells rows of one id apart by their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def row_name(key: Column, id_type: str) -> Column:
    """A document's id and text key as one value without NULLs; documents without id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0).cast(id_type)).alias("id"), key.alias("key"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, n_links and kept.

    ``class_id`` is the smallest doc_id of all documents joined by chains of
    similar texts, ``n_links`` the number of verified links of the document's
    text, and ``kept`` is true for the one document that stands for its class.
    Texts that differ only in case, spacing or punctuation are copies. A text
    without words is like no other: its class is its own doc_id. Rows without
    doc_id take part; a class of only such rows has a NULL class_id. Rows that
    repeat both doc_id and text are marked alike. Only ``doc_id`` and ``text``
    are read.

    Copies are folded into one node first, so a group of thousands costs one
    signature row. In each bucket of a band the most widely shared text is the
    centre and all others are compared with it first, which joins most of a
    large group at a cost in proportion to its size. What then still lies in
    different components of a bucket is compared across them: pair by pair in a
    small bucket, and in larger ones all texts outside the largest component
    with all texts, block by block. ``n_links`` counts the links that this
    needed, not all pairs of similar texts.
    """
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(
        _sign, f"doc_id {id_type}, text_key bigint, print binary, bands array<bigint>"), "signatures")
    # A node is named by its first document, so the smallest name of a component names the class.
    name = row_name(F.col("text_key"), id_type)
    nodes = stored(signed.where("print is not null").groupBy("print").agg(
        F.min(name).alias("node"), F.first("bands").alias("bands")), "texts")

    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(shared, "band"), "shared-buckets")
    reach = buckets.groupBy("node").agg(F.sum("size").alias("reach"))
    buckets = stored(buckets.join(reach, "node"), "ranked-buckets")
    centres = buckets.groupBy("band").agg(F.max(F.struct("reach", "node")).alias("top")).select("band", F.col("top.node").alias("b"))
    to_centre = stored(buckets.select("band", F.col("node").alias("a")).join(centres, "band").where("a <> b")
                       .select("a", "b").distinct(), "centre-pairs")

    wanted = buckets.select("node").distinct()
    texts = stored(likely_in(rows.withColumn("node", name).select("node", "text"), wanted, "node")
                   .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")
    links = stored(_similar_pairs(to_centre, texts), "links")

    part = stored(nodes.select("print", "node").join(connected_components(links), "node", "left")
                  .select("print", "node", F.coalesce("component", "node").alias("component")), "first-classes")
    rest = stored(_remaining_pairs(buckets, part).join(to_centre, ["a", "b"], "left_anti"), "remaining-pairs")
    more = stored(_similar_pairs(rest, texts), "more-links")
    part = _joined_classes(part, more)
    last = stored(_links_in_large_buckets(buckets, part, texts), "last-links")
    part = _joined_classes(part, last)

    links = links.union(more).union(last)
    counts = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = stored(part.join(counts, "node", "left").select("print", F.col("component").alias("head"), "n_links"), "classes")
    alone = F.col("head").isNull()
    return signed.select("doc_id", "text_key", "print").join(classes, "print", "left").select(
        "doc_id", "text_key",
        F.when(alone, F.col("doc_id")).when(~F.col("head.no_id"), F.col("head.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | (name == F.col("head"))).alias("kept"))


def _joined_classes(part: DataFrame, links: DataFrame) -> DataFrame:
    """The texts with their components after further links between these."""
    ends = part.select("node", "component")
    joined = connected_components(links.join(ends.toDF("a", "part_a"), "a").join(ends.toDF("b", "part_b"), "b")
                                  .where("part_a <> part_b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    return stored(part.join(joined.toDF("component", "head"), "component", "left")
                  .select("print", "node", F.coalesce("head", "component").alias("component")), "joined-classes")


def _remaining_pairs(buckets: DataFrame, part: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket but not yet a component.

    A small bucket gives all of them. In a larger one the texts outside the
    centre's component get a centre of their own, so that a second large group
    is joined before its texts are matched one by one.
    """
    placed = buckets.join(part.select("node", "component"), "node")
    small = placed.where(F.col("size") <= SMALL_BUCKET).select("node", "component", "band")
    pairs = (small.toDF("a", "part_a", "band").join(small.toDF("b", "part_b", "band"), "band")
             .where("a < b and part_a <> part_b").select("a", "b"))

    large = placed.where(F.col("size") > SMALL_BUCKET)
    top = F.max(F.struct("reach", "node", "component")).alias("top")
    main = large.groupBy("band").agg(top).select("band", F.col("top.component").alias("main"))
    outside = stored(large.join(main, "band").where("component <> main").select("band", "reach", "node", "component"), "outside-centre")
    centres = outside.groupBy("band").agg(top).select("band", F.col("top.node").alias("centre"), F.col("top.component").alias("main"))
    to_centre = outside.join(centres, "band").where("component <> main").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    return pairs.union(to_centre).distinct()


def _overlap_links(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links that join components of the left texts with others, found by shingles that texts of both sides share.

    A list of the left texts of each shingle gives the overlaps of a right
    text with all left ones at once. Of all links between two components only
    one is returned, so there are fewer links than texts.
    """
    links: list[tuple[int, int]] = []
    if not len(left) or not len(right):
        return pa.table({"a": left["node"].slice(0, 0), "b": right["node"].slice(0, 0)})
    key, weight = _weighted_shingles(left["text"].combine_chunks())
    owner, shingle = (key >> _SHINGLE_BITS).astype(np.int64), key & _LOW
    size = np.bincount(owner, weight, len(left))
    order = np.argsort(shingle, kind="stable")
    owner, shingle, weight = owner[order], shingle[order], weight[order]

    other_key, other_weight = _weighted_shingles(right["text"].combine_chunks())
    other, other_shingle = (other_key >> _SHINGLE_BITS).astype(np.int64), other_key & _LOW
    other_size = np.bincount(other, other_weight, len(right))
    first = np.searchsorted(shingle, other_shingle, "left")
    count = np.searchsorted(shingle, other_shingle, "right") - first
    begins = np.searchsorted(other, np.arange(len(right) + 1))
    pairs_before = np.concatenate([[0], np.cumsum(count)])[begins]

    names, place = np.unique(np.concatenate([left["place"].to_numpy(), right["place"].to_numpy()]), return_inverse=True)
    joined = np.arange(len(names))  # the component that each component now belongs to
    start = 0
    while start < len(right) and (joined[place] != joined[place[0]]).any():
        end = min(max(start + 1, int(np.searchsorted(pairs_before, pairs_before[start] + _PAIRS_AT_ONCE, "right")) - 1), start + 1 + _PAIRS_AT_ONCE // len(left))
        some = slice(begins[start], begins[end])
        repeats = count[some]
        at = np.repeat(first[some] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        cell = np.repeat((other[some] - start) * len(left), repeats) + owner[at]
        shared = np.bincount(cell, np.minimum(np.repeat(other_weight[some], repeats), weight[at]), (end - start) * len(left)).reshape(end - start, len(left))
        b, a = np.nonzero(shared / np.maximum(other_size[start:end, None] + size[None, :] - shared, 1) >= SIMILARITY)
        b += start
        _, distinct = np.unique(place[a] * len(names) + place[len(left) + b], return_index=True)
        for i in distinct:
            one, two = joined[place[a[i]]], joined[place[len(left) + b[i]]]
            if one != two:
                joined[joined == two] = one
                links.append((a[i], b[i]))
        start = end
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": left["node"].take(pa.array(a)), "b": right["node"].take(pa.array(b))})


def _links_in_large_buckets(buckets: DataFrame, part: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts that share a large bucket and are not yet in one component.

    Most texts of a bucket are in one component by now. The others are
    compared with all texts of the buckets that this component leads. Both
    sides are dealt to blocks of a few hundred kilobytes, and every two blocks
    meet in a task, so no group is ever held whole and no pair leaves its task
    but the few that join components.
    """
    placed = buckets.where(F.col("size") > SMALL_BUCKET).join(part.select("node", "component"), "node").select("band", "node", "component")
    main = (placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
            .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
            .select("band", F.col("top.component").alias("main")))
    apart = stored(placed.join(main, "band").select(
        F.xxhash64("main").alias("leader"), "node", F.xxhash64("component").alias("place"), (F.col("component") != F.col("main")).alias("outside"))
        .distinct(), "split-buckets")
    wanted = apart.select("node").distinct()
    crowd = stored(likely_in(texts, wanted, "node").join(apart, "node"), "split-texts")

    length = F.octet_length("text") + 64
    blocks = stored(crowd.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("outside"), length)) / BLOCK_BYTES).alias("lefts"), F.ceil(F.sum(length) / BLOCK_BYTES).alias("rights")), "block-counts")
    dealt = crowd.join(blocks, "leader")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own))
        meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        columns = ["leader", "left", "right", "node", "place", "text"]
        return rows.withColumn(own[:-1], block).withColumn(other[:-1], meets).select(*columns).toDF(*columns)  # apart from the other side's

    keys = ["leader", "left", "right"]
    node = crowd.schema["node"].dataType.simpleString()
    return (spread(dealt.where("outside"), "lefts", "rights").groupBy(*keys).cogroup(spread(dealt, "rights", "lefts").groupBy(*keys))
            .applyInArrow(_overlap_links, f"a {node}, b {node}"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest doc_id.

    Rows with the same doc_id and text count as one document. Columns stay as they came.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.struct("*").alias("row"), row_name(text_key(F.col("text")), id_type).alias("name"))
    marked = near_duplicate_classes(docs).select(row_name(F.col("text_key"), id_type).alias("name"), "kept")
    touched = stored(marked.groupBy("name").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
                     .where("rows > 1 or not kept"), "repeated-or-dropped")
    # Most documents are neither repeated nor dropped and need no shuffle.
    left = (likely_in(rows, touched, "name").join(touched.where("not kept"), "name", "left_anti")
            .select("row", "name").dropDuplicates(["name"]))
    return likely_in(rows, touched, "name", "left_anti").union(left).select("row.*")
