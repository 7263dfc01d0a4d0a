"""Near duplicates among texts: fast similarity sketches, banding and a check on the full sets.

A text is the set of its runs of five words.  Its sketch has a fixed number of
coordinates.  In each round every member of the set is hashed to a coordinate
and a value, and the lowest value, with the round before it, stays; rounds go on
until every coordinate is filled, the later ones by filling a set coordinate
each.  Two sketches agree in about as many coordinates as the sets are similar,
with a deviation that is as small as for independent draws.

Bands of coordinates bring likely pairs together in buckets.  Texts whose
sketches agree enough to be similar form clusters.  Each text is compared with
one representative of its bucket first, which settles most buckets; where more
than one cluster is left in a bucket, all its members are compared.  Within a
cluster, all texts are compared: by their sketches first, then on their full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import Forest, keyed_texts, runs, text_slices, tiled
from changeflow.llm.components import connected
from changeflow.llm.shared_files import stored

WORDS = 5
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
TILE = 512
TILE_BYTES = 8_000_000
SKETCHED = "row bigint, doc_id bigint, n_shingles bigint, same binary, sketch binary, bands array<bigint>"
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256 + WORDS + 2 * COORDINATES + 2, np.uint64) | np.uint64(1)
BYTE_VALUES, PLACES, SEEDS = np.split(VALUES, [256, 256 + WORDS])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """64-bit hashes of runs of words, for many texts at once."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.white = np.zeros(256, bool)
        self.white[[32, *range(9, 14)]] = True
        self.power = self.inverse = np.ones(1, np.uint64)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and its hash."""
        white = self.white[data]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]  # the data begin and end with white space
        while len(self.power) <= len(data):
            many = len(self.power)
            self.power = np.append(self.power, self.power * np.uint64(pow(self.BASE, many, 1 << 64)))
            self.inverse = np.append(self.inverse, self.inverse * np.uint64(pow(self.BASE, -many, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * self.power[:len(data)]))
        return starts, mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """The sorted distinct shingles of each text; A-Z count as a-z."""
        coded = [t.encode().lower() for t in texts]
        starts, words = self.words(np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8))
        bounds = np.searchsorted(starts, np.append(0, np.cumsum([len(c) + 1 for c in coded])))
        padded = np.append(words, np.zeros(WORDS, np.uint64))
        runs_of = sum(padded[k:k + len(words)] * PLACES[k] for k in range(WORDS)) if len(words) else words
        shingles, out = mix(runs_of), []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= WORDS:
                out.append(np.unique(shingles[a:b - WORDS + 1]))
            else:  # the whole sequence, apart from any run of five
                whole = (words[a:b] * PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)
                out.append(mix(whole) if b > a else words[:0])
        return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates per set; an empty set has the highest value everywhere."""
    found = np.full((len(sets), COORDINATES), EMPTY)
    members = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for step in range(2 * COORDINATES):
        if not len(members):
            break
        drawn = mix(members * SEEDS[step] + SEEDS[-1 - step])
        if step < COORDINATES:
            at = ((drawn >> np.uint64(40)) * np.uint64(COORDINATES) >> np.uint64(24)).astype(np.int64)
        else:
            at = np.full(len(members), step - COORDINATES)
        value = np.uint64(step << 40) | (drawn & np.uint64((1 << 40) - 1))
        np.minimum.at(found.reshape(-1), owner * COORDINATES + at, value)
        open_rows = (found == EMPTY).any(1)[owner]
        members, owner = members[open_rows], owner[open_rows]
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One hash per band of coordinates."""
    grouped = found.reshape(len(found), BANDS, ROWS)
    total = (mix(grouped) * VALUES[:ROWS]).sum(2, dtype=np.uint64)
    return mix(total + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_agreement(similarity: float) -> int:
    """How many coordinates sketches of similar sets share at least: seven deviations below the mean."""
    return int(COORDINATES * similarity - 7 * (COORDINATES * similarity * (1 - similarity)) ** 0.5)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """The set's size, digest, sketch (a byte per coordinate) and bands of every text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        shingler = Shingler()
        for rows in text_slices(batches, limit=1_000_000):
            sets = shingler.sets(rows["text"].to_pylist())
            found = sketches(sets)
            sizes = [len(s) for s in sets]
            same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            keys = [k if n else k[:0] for k, n in zip(band_keys(found), sizes)]
            offsets = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            short = mix(found).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows["row"], rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.array([s.tobytes() for s in short], pa.binary()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(keys))],
                ["row", "doc_id", "n_shingles", "same", "sketch", "bands"])

    return docs.mapInArrow(sketch, SKETCHED)


def agreeing(pairs: DataFrame, least: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches agree in at least so many coordinates."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                x, y = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(-1, COORDINATES)
                        for c in ("sketch_a", "sketch_b"))
                yield rows.select(["a", "b"]).filter(pa.array((x == y).sum(1) >= least))

    return pairs.mapInArrow(agree, "a bigint, b bigint")


def agreeing_in_tiles(members: DataFrame, least: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts of each pair of tiles whose sketches agree so far.

    A text that is connected already is not compared again, so a tile pair gives
    fewer links than it has texts.
    """
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in runs(batches):
            names = pair["row"].to_numpy()
            marks = np.frombuffer(b"".join(pair["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            side = np.array([-1 if s is None else s for s in pair["side"].to_pylist()])
            waiting, links = np.ones(len(names), bool), []
            for start in range(len(names)):
                reached = [start] if waiting[start] else []
                waiting[start] = False
                while reached:
                    i = reached.pop()
                    others = np.flatnonzero(waiting & ((side != side[i]) | (side == -1)))
                    near = others[(marks[others] == marks[i]).sum(1) >= least]
                    waiting[near] = False
                    reached += near.tolist()
                    links += [(names[i], names[j]) for j in near]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return members.mapInArrow(agree, "a bigint, b bigint")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    small, large = sorted((len(x), len(y)))
    if 100 * small < percent * large:
        return False
    shared = small + large - len(np.union1d(x, y))
    return 100 * shared >= percent * (small + large - shared)


def verified(texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts within each ``pair`` of tiles.

    Texts of side 0 are compared with those of side 1, texts without a side with all others.  Texts that are connected already are not compared again, so a tile pair
    gives fewer links than it has texts.
    """
    least = least_agreement(percent / 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for pair in runs(batches):
            sets = shingler.sets(pair["text"].to_pylist())
            names, side = pair["row"].to_pylist(), pair["side"].to_pylist()
            marks = np.frombuffer(b"".join(pair["sketch"].to_pylist()), np.uint8).reshape(len(sets), -1)
            forest, links = Forest(len(sets)), []
            right = np.array([s != 0 for s in side])
            for i, s in enumerate(side):
                if s == 1:
                    continue
                agree = (marks == marks[i]).sum(1)
                likely = np.flatnonzero((agree >= least) & right)
                for j in likely[np.argsort(-agree[likely], kind="stable")].tolist():
                    if (s == 0 or j > i) and forest.root(i) != forest.root(j) \
                            and similar(sets[i], sets[j], percent):
                        forest.join(i, j)
                        links.append((names[i], names[j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], ["a", "b"])

    return texts.mapInArrow(compare, "a bigint, b bigint")


def confirmed(members: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts of each cluster.

    ``members`` has ``row``, ``cluster``, ``text``, ``sketch`` and ``n_shingles``.
    Each text meets its cluster's representative, of which every tile of the
    cluster gets a copy.  Texts that are similar to it are connected and not
    compared with each other.  So a cluster's texts are copied once, and again
    for each tile of texts unlike the representative.
    """
    tiles = F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum("n_shingles") * 8 / TILE_BYTES))
    sizes = members.groupBy("cluster").agg(tiles.alias("tiles"), F.min(F.struct(
        F.xxhash64("row"), "row"))["row"].alias("chosen"))
    own = F.pmod(F.xxhash64("row"), F.col("tiles"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
    chosen = F.col("row") == F.col("chosen")
    spread = (members.join(sizes, "cluster").withColumn("side", F.when(chosen, 0).otherwise(1))
              .withColumn("tile", F.explode(F.when(chosen, every).otherwise(F.array(own)))))
    first = stored(verified(met(spread, "cluster", "tile"), percent), f"{folder}/to-representatives")

    reached = first.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    rest = stored(members.select("cluster", "row", "n_shingles").join(sizes.select("cluster", "chosen"), "cluster")
                  .where(~chosen).join(reached, "row", "left_anti"), f"{folder}/unlike")
    few = rest.groupBy("cluster").agg(tiles.alias("rest_tiles"))
    apart = rest.select("row", F.lit(True).alias("apart"))
    open_clusters = (members.join(few, "cluster").join(sizes.select("cluster", "tiles"), "cluster")
                     .join(apart, "row", "left").withColumn("apart", F.coalesce("apart", F.lit(False))))
    apart_own = F.pmod(F.xxhash64("row"), F.col("rest_tiles"))
    apart_every = F.sequence(F.lit(0).cast("bigint"), F.col("rest_tiles") - 1)
    across = (open_clusters.withColumn("side", (~F.col("apart")).cast("int"))
              .withColumn("i", F.explode(F.when(F.col("apart"), F.array(apart_own)).otherwise(apart_every)))
              .withColumn("j", F.explode(F.when(F.col("apart"), every).otherwise(F.array(own)))))
    among = tiled(open_clusters.where("apart").select("row", "cluster", "text", "sketch", "rest_tiles"),
                  "cluster", "rest_tiles")
    return first.union(verified(met(across, "cluster", "i", "j"), percent)).union(verified(among, percent))


def met(dealt: DataFrame, *place: str) -> DataFrame:
    """Rows with equal values in ``place`` next to each other, as ``verified`` takes them."""
    return (dealt.select("row", "text", "sketch", "side", F.struct(*place).alias("pair"),
                         F.xxhash64(*place).alias("key"))
            .repartition("key").sortWithinPartitions("key", "pair").drop("key"))


def near_duplicates(docs: DataFrame, folder: str, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Texts linked by at least ``percent`` percent of shared five-word runs, and their groups.

    Words are what stands between ASCII white space, with A-Z as a-z.  A text of
    fewer than five words is one run; a null text or one without words has none
    and links with nothing.  One row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included),
    ``kept`` (true for one row of each group, the first with that id) and
    ``row``.  Texts with the same set are compared once.

    ``row`` is the row's number in ``row_col``, if given: a column of a table
    that numbers its rows.  Without it the texts are numbered and stored first.
    ``folder`` takes the intermediate tables.  Other columns are left behind.
    """
    if row_col is None:
        texts = stored(keyed_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()),
                       f"{folder}/texts")
    else:
        texts = keyed_texts(docs, id_col, text_col, docs[row_col].alias("row"))
    known = stored(sketch_texts(texts), f"{folder}/sketches")
    classes = stored(known.where("same is not null").groupBy("same").agg(F.min("row").alias("first")),
                     f"{folder}/classes")
    members = known.join(classes.select(F.col("first").alias("row")), "row")
    placed = members.select("row", F.explode("bands").alias("band"))
    buckets = (placed.groupBy("band").agg(F.min(F.xxhash64("row")).alias("chosen"), F.count("*").alias("n"))
               .where("n > 1"))
    shared = stored(placed.join(buckets, "band"), f"{folder}/shared")
    pairs = shared.where(F.xxhash64("row") != F.col("chosen")).select(F.col("row").alias("b"), "chosen").distinct()
    marks = members.select("row", "sketch")
    pairs = (pairs.join(marks.select(F.xxhash64("row").alias("chosen"), F.col("row").alias("a"),
                                     F.col("sketch").alias("sketch_a")), "chosen")
             .join(marks.toDF("b", "sketch_b"), "b").select("a", "b", "sketch_a", "sketch_b"))
    least = least_agreement(percent / 100)
    first_links = stored(agreeing(pairs, least), f"{folder}/first-links")
    settled = connected(first_links, f"{folder}/settled").toDF("row", "cluster")
    # Members unlike their representative can be like each other.
    cluster = F.struct(F.col("cluster").isNull().alias("alone"), F.coalesce("cluster", "row").alias("name"))
    unsettled = (shared.where("n > 2").join(settled, "row", "left").groupBy("band", "n")
                 .agg(F.min(cluster).alias("low"), F.max(cluster).alias("high")).where("low != high")
                 .select("band", F.ceil(F.col("n") / TILE).alias("tiles")))
    dealt = tiled(shared.select("row", "band").join(unsettled, "band").join(marks, "row"), "band", "tiles")
    clusters = connected(first_links.union(agreeing_in_tiles(dealt, least)), f"{folder}/clusters")
    sized = stored(clusters.toDF("row", "cluster").join(known.select("row", "n_shingles", "sketch"), "row"),
                   f"{folder}/members")
    near = stored(texts.select("row", "text").join(sized, "row"), f"{folder}/near")
    links = confirmed(near, percent, folder)
    joined = connected(links, f"{folder}/components").toDF("first", "component")
    # A set without links is a component of its own, named apart from the others.
    groups = (classes.join(joined, "first", "left")
              .select("same", F.col("component").isNotNull().alias("linked"),
                      F.coalesce("component", "first").alias("component")))
    rows = stored(known.select("row", "doc_id", "n_shingles", "same").join(groups, "same", "left")
                  .select("row", "doc_id", "n_shingles", "linked", "component"), f"{folder}/rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "row")).alias("first")
    lowest = stored(rows.where("component is not null").groupBy("linked", "component").agg(first),
                    f"{folder}/lowest")
    return rows.join(lowest, ["linked", "component"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"), "row")
