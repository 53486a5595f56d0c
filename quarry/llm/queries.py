"""Queries over a folder of tables: each applies one operator to a whole table
and reduces its output to the columns that a report or a comparison needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, chat, exact, hosts, latent, near, packing, passages, phrases, prefixes, toxicity, whitening
from quarry.llm.tokens import tokenizer_file
from quarry.session import reliable_checkpoint
from quarry.sources.tables import read_table

#: The id that ends each document in packed sequences.
END_ID = 1


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold the same text, and which one of them stays."""
    docs = read_table(spark, folder, "documents")
    index = exact.new_index(spark)
    index.add(docs)
    return exact.judge(docs, index)


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


#: Which hosts and paths the page collection takes or leaves out.
PAGE_RULES = [hosts.Rule("block", "net/"), hosts.Rule("allow", "example.net/en/"),
              hosts.Rule("block", "example.com/de/"), hosts.Rule("allow", "org/fr/")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by its host's neighbours."""
    return hosts.judge_pages(read_table(spark, folder, "pages"), PAGE_RULES)


def _part_of(doc_id: str, parts: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.filter(_part_of("doc_id", 4) != 2))
    return (toxicity.score(docs, model)
            .select("doc_id", (_part_of("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to the next one, and to itself with its second half replaced from there."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = phrases.with_next(phrases.add_fingerprint(docs), ["text", "fingerprint"], ranges, docs)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n - half).cast("int")), F.substring("next_text", F.lit(1), half))
    both = phrases.add_fingerprint(
        pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint"),
        "edited", "edited_fingerprint")
    compared = phrases.add_likeness(
        both.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint", "next_fingerprint"),
        {"near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "next_fingerprint")})
    return compared.select("doc_id", "n_chars", "edited_sha256",
                           *(F.lower(F.hex(name)).alias(name) for name in ("fingerprint", "edited_fingerprint")),
                           "near_edited", "near_next")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chat.render(read_table(spark, folder, "conversations"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    linked = near.link_documents(read_table(spark, folder, "documents"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    left = passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a latent-state model, next to single-word frequencies."""
    return latent.score(read_table(spark, folder, "documents"), _part_of("doc_id", 7) == 2)


def whitened_embeddings(spark: SparkSession, folder: str, most: int = 8) -> DataFrame:
    """Every embedding along the components of largest variance, and how far the whole is from uncorrelated."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding", most)
    rows = reliable_checkpoint(whitening.whiten(vectors, "vec_id", "embedding", model))
    pairs = [(i, j) for i in range(len(model.variances)) for j in range(i + 1)]
    found = rows.agg(F.count(F.lit(1)), *(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    error = max((abs(value - (i == j)) for value, (i, j) in zip(found[1:], pairs)), default=0.0)
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.variances)).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return prefixes.join_similar(read_table(spark, folder, "documents"))
