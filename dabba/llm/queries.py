"""The corpus jobs over stored tables, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``. Each job
applies one operator of this package to its whole table and returns short rows that describe the
outcome for every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm import exact_dedup, html_blocks, merkle, minhash, mixing, outliers, packing, phrases, resampling, secrets, sharding, sketches
from dabba.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each group of equal texts stays (the largest id), with every text's SHA-256."""
    docs = _table(spark, data_dir, "documents")
    hashed = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    marked = exact_dedup.mark_duplicates(hashed, carry=("text_sha256",))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.taken_words(_table(spark, data_dir, "documents"))


SHARDS = 24


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(docs, "doc_id", tree)
    placed = sharding.assign_shards(placed, "doc_id", sharding.with_new_region(tree, SHARDS), "grown_shard")
    slotted = sharding.number_slots(stored(placed), ["doc_id", "text_crc32", "size"])
    return slotted.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def _good_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids labelled as good text without toxic content."""
    return _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents importance resampling toward the texts labelled good selects."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    chosen = resampling.resample(docs, _good_ids(spark, data_dir))
    return chosen.select("doc_id", "log_weight", "draw", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that share at least 80% of their four-word shingles, directly or by links."""
    groups = minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), with_ids=False)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that fail basic length and repetition rules or are outliers of their source."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    counted = outliers.text_statistics(docs).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ruled = outliers.statistic_vector(counted).withColumn("base_failed", failed)
    measured = outliers.distances(ruled)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= outliers.CUTOFF)).alias("kept"), "distance", *outliers.VECTOR,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the known forms and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def number_of(kind: str):
        rank = secrets.KINDS.index(kind)
        return F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    counts = [number_of("assign"), number_of("access"), number_of("hex")]
    digest = F.sha2(secrets.spans_text(F.col("known")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.spans_text(F.col("spans")).alias("spans"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    pages = _table(spark, data_dir, "pages")
    text = html_blocks.main_text(html_blocks.trained_labeller())(F.col("html"))
    found = pages.select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


# Documents that get their letters A-Z lower-cased in the tamper test: those whose id has this residue.
TAMPER_EVERY = 5


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a hash tree over the table, and whether its text still leads to the root.

    A fifth of the documents is told with lower-cased text, as if it had been tampered with.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, data_dir, "documents").select(*fields, "text")
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % TAMPER_EVERY == 0, F.lit(False))
    found_text = F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", merkle.leaf_digest(*fields, "text").alias("leaf"), found_text.alias("text"), "lang", "n_chars"
    ).select("doc_id", "source", "leaf", merkle.leaf_digest(*fields, "text").alias("found_leaf"))
    proven = merkle.with_proofs(*merkle.build(leaves, "source", ["doc_id"], "leaf"))
    folded = merkle.folded_root(F.col("row.found_leaf"), F.col("path"))
    return proven.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited version and to its neighbour."""
    return sketches.edit_likeness(_table(spark, data_dir, "documents"))
