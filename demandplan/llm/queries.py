"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandplan.llm import (
    decontaminate,
    jaccard,
    language,
    line_dedup,
    packing,
    prefix_trie,
    private_data,
    simhash,
    token_files,
    toxicity,
    vector_codes,
)
from demandplan.session import fresh_dir


def held_out() -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place, count and checksum from the files."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(_read(spark, data_dir, "documents"), path, _tokenizer(), end_id=2)
    return (token_files.token_starts(spark, path).join(token_files.token_checksums(spark, path), ["shard", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    labels = _read(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit(toxicity.training_rows(_read(spark, data_dir, "documents").where(~held_out()), labels))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    rows = _read(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    scored = toxicity.toxicity_scores(rows, fitted_toxicity(spark, data_dir))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ones that are not held out."""
    documents = _read(spark, data_dir, "documents")
    profiles = language.language_profiles(documents.where(~held_out()).select("lang", "text"))
    return language.identify_language(documents.select("doc_id", held_out().alias("held_out"), "text"), profiles)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return jaccard.near_duplicate_classes(_read(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a test item, with the item and how much of it they hold."""
    return decontaminate.benchmark_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _tokenizer(), end_id=1)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the base spans, and all spans with the added ones."""
    found = private_data.private_spans(_read(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    place = F.create_map(*[x for k, kind in enumerate(private_data.KINDS) for x in (F.lit(kind), F.lit(k))])
    every = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s.start.alias("start"), place[s.kind].alias("place"), s.end.alias("end"), s.kind.alias("kind"))))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed(every).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and their likeness to each other and to the next document.

    For documents with an id divisible by 50, ``similar_ids`` lists the other
    documents whose fingerprint is within the search radius, and ``n_similar``
    is their number.
    """
    pairs = simhash.with_next_text(_read(spark, data_dir, "documents")).withColumn(
        "edited", simhash.edited(F.col("text"), F.col("next_text")))
    path = fresh_dir(spark, "texts")
    # The facts travel with the terms' sums, so that texts are shuffled once.
    facts = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    texts = pairs.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         F.posexplode(F.array("text", "edited")).alias("kind", "text"))
    simhash.fingerprints(texts, [*facts, "kind"]).write.parquet(path)
    prints = spark.read.parquet(path)
    facts = prints.where("kind = 0").select(*facts).dropDuplicates(["doc_id"])
    own = prints.where("kind = 0").select("doc_id", "fingerprint").dropDuplicates(["doc_id"])
    changed = prints.where("kind = 1").select("doc_id", F.col("fingerprint").alias("edited")).dropDuplicates(["doc_id"])
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    copies = own.groupBy(F.col("fingerprint").alias("other")).agg(F.collect_list("doc_id").alias("ids"))
    similar = (simhash.within_radius(own.where("doc_id % 50 = 0"), own).join(copies, "other")
               .groupBy("fingerprint").agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("ids")))
    none = F.lit(0).cast("long")
    found = (facts.join(own, "doc_id", "left").join(changed, "doc_id", "left").join(following, "next_id", "left")
             .join(similar, "fingerprint", "left"))
    others = F.when(F.col("doc_id") % 50 == 0, F.array_remove(F.coalesce("ids", F.array().cast("array<long>")), F.col("doc_id")))
    fp, edit, after = (F.coalesce(c, none) for c in ("fingerprint", "edited", "following"))
    return found.select("doc_id", "n_chars", "edited_sha256", F.lpad(F.lower(F.hex(fp)), 16, "0").alias("fingerprint"),
                        F.lpad(F.lower(F.hex(edit)), 16, "0").alias("edited_fingerprint"),
                        simhash.likeness(fp, edit).alias("near_edited"), simhash.likeness(fp, after).alias("near_next"),
                        F.size(others).cast("long").alias("n_similar"), others.alias("similar_ids"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings, with the error of each vector, of each label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_read(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix tree of all conversations, each of which takes over the first turns of the base of its group of five ids."""
    conv = F.col("conv_id")
    return prefix_trie.prefix_tree(_read(spark, data_dir, "conversations"), family=conv - F.pmod(conv, F.lit(5)),
                                   head=F.crc32(conv.cast("string").cast("binary")) % 9)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to earlier documents, and a digest of the text that stays."""
    documents = _read(spark, data_dir, "documents")
    kept = line_dedup.with_kept_text(documents, line_dedup.kept_lines(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
