"""Exact duplicates by naming blocks of text, without hashes that could collide.

Each text, freed of white space, is cut into blocks of a fixed size.  Equal
blocks get the same integer name: blocks are sorted next to their equals, and
the lowest place among them names them all.  Then adjacent names are paired, and
the pairs are named in the same way, until each text has one name left.  Two
texts share that name if and only if they are equal.

A block that a large share of all texts contain is spread over many tasks: the
most frequent contents are counted first, named task by task, and the few
resulting names are made one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.shared_files import stored

BLOCK_CHARS = 8192
WHITE = r"[\x20\x09-\x0D]+"
ROW = ["row", "doc_id", "chars", "sha256"]


def name_equal(rows: DataFrame, content: list[str], total: int, folder: str, label: str) -> DataFrame:
    """Replace ``content`` by ``name``, the lowest ``place`` among all rows of equal content.

    The result is stored under ``folder``.  Frequent contents are found by their
    hashes; which rows are equal is decided on the content itself.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most, share = 8 * tasks, max(total // (8 * tasks), 1)
    hashed = rows.withColumn("hash", F.xxhash64(*content))
    frequent = (hashed.groupBy("hash").count().where(F.col("count") > share)
                .orderBy(F.desc("count")).limit(most)
                .select("hash", F.ceil(F.col("count") / share).alias("tasks")))
    spread = (hashed.join(F.broadcast(frequent), "hash", "left")
              .withColumn("task", F.when(F.col("tasks").isNotNull(),
                                         F.pmod(F.xxhash64("place"), "tasks")))
              .repartition("hash", "task"))
    equal = Window.partitionBy("hash", "task", *content)
    named = spread.withColumn("name", F.min("place").over(equal)).withColumn(
        "first", F.when(F.col("task").isNotNull() & (F.col("name") == F.col("place")),
                        F.struct(*content)))
    named = stored(named.drop(*content, "hash", "task", "tasks"), f"{folder}/{label}")
    firsts = named.where("first is not null").select("name", "first")
    final = firsts.groupBy("first").agg(F.min("name").alias("final"))
    merged = firsts.join(final, "first").select("name", "final")  # at most one row per spread task
    return (named.drop("first").join(F.broadcast(merged), "name", "left")
            .withColumn("name", F.coalesce("final", "name")).drop("final"))


def exact_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id",
                     text_col: str = "text", block_chars: int = BLOCK_CHARS,
                     row_col: str | None = None) -> DataFrame:
    """Which texts are equal once all ASCII white space is gone, and which row of each stays.

    One row per input row: ``doc_id``, ``sha256`` (of the text without white
    space), ``keep_id``, ``group_size`` and ``kept``.  The row with the longest
    original text stays, then the smallest id (a null id comes last), then the
    earlier row, so exactly one of several identical rows stays.  Null texts
    count as empty and equal each other.  Other columns are left behind.
    ``row`` is the row's number in ``row_col``, if given, or else one that holds
    within this result only.  ``folder`` takes the intermediate tables.
    """
    row = F.monotonically_increasing_id() if row_col is None else docs[row_col]
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(row.alias("row"), docs[id_col].alias("doc_id"),
                        F.length(text).alias("chars"), F.regexp_replace(text, WHITE, "").alias("bare"))
    cut = F.when(F.length("bare") <= block_chars, F.array("bare")).otherwise(
        F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = (texts.select("row", "doc_id", "chars", F.unhex(F.sha2("bare", 256)).alias("sha256"),
                           cut.alias("blocks"))
              .select(*ROW, F.size("blocks").alias("parts"), F.posexplode("blocks").alias("at", "block"))
              .withColumn("place", F.monotonically_increasing_id()))
    total = docs.count()
    named, level, done = name_equal(blocks, ["block"], total, folder, "names-0"), 0, None
    while True:
        whole = named.where("parts = 1").select(*ROW, F.lit(level).alias("level"), "name")
        done = whole if done is None else done.unionByName(whole)
        rest = named.where("parts > 1")
        if rest.isEmpty():
            break
        left = F.col("at") % 2 == 0
        pairs = (rest.groupBy(*ROW, "parts", F.floor(F.col("at") / 2).alias("half"))
                 .agg(F.min("place").alias("place"), F.max(F.when(left, F.col("name"))).alias("a"),
                      F.max(F.when(~left, F.col("name"))).alias("b"))
                 .withColumn("parts", F.ceil(F.col("parts") / 2)).withColumnRenamed("half", "at"))
        level += 1
        named = name_equal(pairs, ["a", "b"], total, folder, f"names-{level}")
    order = F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = stored(done.groupBy("level", "name").agg(F.min(order).alias("keep"),
                                                     F.count("*").alias("group_size")),
                    f"{folder}/groups")
    return done.join(groups, ["level", "name"]).select(
        "doc_id", F.lower(F.hex("sha256")).alias("sha256"), F.col("keep.doc_id").alias("keep_id"),
        "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "row")
