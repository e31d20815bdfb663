"""Queries that run each corpus operator on a directory of tables, given ``(spark, sf_dir)``.

``sql/`` contains brute-force DuckDB reference queries for the exact searches.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from emberscope.llm import quality
from emberscope.llm.corpus import (
    sample_labelled_examples,
    read_corpus_table,
    tokenizer_path,
)
from emberscope.llm.decontamination import find_benchmark_overlap
from emberscope.llm.jaccard_join import cluster_near_duplicates
from emberscope.llm.piece_dropout import encode_pieces
from emberscope.llm.repeated_passages import remove_repeated_passages
from emberscope.llm.secret_scan import scan_secrets
from emberscope.llm.token_files import read_token_files, write_token_files
from emberscope.llm.toxicity import learn_insults, toxicity_scores
from emberscope.llm.url_filter import filter_urls
from emberscope.llm.vector_search import quantize, top_k
from emberscope.plans.staging import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def get_reference_sql(query_name: str) -> str:
    """Return a query's DuckDB reference SQL, which expects a same-named view per table and unique ids."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text()


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels of the 25% marked ``held_out`` are never used."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    insults = learn_insults(
        sample_labelled_examples(docs, labels.filter(~is_holdout), "toxic")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity_scores(docs, insults).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def piece_dropout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids with 10% BPE dropout."""
    return encode_pieces(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to the rules' URLs."""
    return filter_urls(read_corpus_table(spark, sf_dir, "pages"), URL_RULES)


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(docs, output_dir, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-format ones."""
    fixed_format_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_format_kinds
        ),
        sha2(format_spans(filter_spans(*fixed_format_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document against the high-quality examples and flag those kept by resampling."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_importance(
        docs, sample_labelled_examples(docs, labels, "quality")
    )
    return quality.resample(docs, model).drop("digest")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.85 over 4-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), 4, 0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")
