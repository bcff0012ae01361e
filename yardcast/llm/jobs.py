"""Jobs that run the corpus operators on a directory of tables. Most output digests, not text."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.functions.sql import SqlExpr, double_literal, to_select_exprs, is_in
from yardcast.llm import alignment, bpe, language, packing, pii, quality, toxicity, warc
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.collocations import CollocationConfig, mine_collocations
from yardcast.llm.corpus import IS_HELD_OUT, read_corpus, repartition_if_small
from yardcast.llm.embedding_dedup import RecallConfig, find_embedding_duplicates
from yardcast.llm.fingerprints import Lexicon, with_fingerprint
from yardcast.llm.minhash import MinHashSimilarity
from yardcast.llm.near_duplicates import near_duplicate_groups
from yardcast.llm.suffix_dedup import WINDOW_BYTES, mark_repeats
from yardcast.llm.tokenizer_pair import TokenizerPair
from yardcast.llm.vectors import NNDescentConfig
from yardcast.operators.groups import align, salted_join
from yardcast.sources.tables import table_path
from yardcast.sources.workspace import Workspace


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both its token ids and the decoded text."""
    bpe_tokenizer = BpeTokenizer.load(tokenizer)
    encoded = bpe.encode(read_corpus(spark, data_dir), bpe_tokenizer)
    output_columns = {
        "n_tokens": "bigint(size(ids))",
        "ids_sha256": "sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        "decoded_sha256": "sha2(text, 256)",
    }
    return bpe.decode(encoded, bpe_tokenizer).selectExpr(
        "doc_id", *to_select_exprs(output_columns)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the 20% held-out split."""
    docs = read_corpus(spark, data_dir)
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "bigint(size(spans)) AS n_spans",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove passages that appear in an earlier document, and report counts and a digest."""
    output_columns = {
        "n_bytes": "bigint(length(bytes))",
        "n_removed": "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)",
        "n_spans": "bigint(size(removed))",
        "kept_sha256": "sha2(kept_bytes, 256)",
    }
    return mark_repeats(read_corpus(spark, data_dir), window).selectExpr(
        "doc_id", *to_select_exprs(output_columns)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's I-Match fingerprint, using a lexicon built from the whole corpus."""
    docs = read_corpus(spark, data_dir)
    return with_fingerprint(repartition_if_small(docs), Lexicon.of(docs)).select(
        "doc_id", "fingerprint"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = packing.DEFAULT_CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences, and list each piece with its checksum."""
    docs = read_corpus(spark, data_dir)
    pieces = packing.pack_documents(docs, BpeTokenizer.load(tokenizer), capacity)
    placement_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *placement_columns
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC files under ``archives``, then read them back and list the records.

    If an archive is corrupt when read back, the job fails with its name and the offset.
    """
    output = Workspace.open(spark, out_dir)
    manifest = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), output, min_revisit_bytes
    )
    index = warc.read_archives(manifest).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
        "bigint(length(payload)) AS payload_bytes",
        "* EXCEPT (headers, payload)",
    )
    records = output.settle("index", index)
    warc.validate_against_manifest(records, manifest)
    payload_columns = ("payload_bytes", "payload_digest")
    responses = records.filter("record_type = 'response'")
    revisits = salted_join(
        records.filter("record_type = 'revisit'").drop(*payload_columns),
        responses.selectExpr("response_id", "page_id AS refers_to", *payload_columns),
        ["response_id"],
        "page_id",
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", *payload_columns, "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(f"NOT {IS_HELD_OUT}"))
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "bigint(size(clauses)) AS n_clauses",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group the documents that are linked by near duplicates, and keep the first of each group."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashSimilarity(shingle_words, percent)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document, and count and digest the four base kinds."""

    def format_spans(spans: SqlExpr) -> SqlExpr:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_columns = {
        f"n_{k}": f"bigint(size(filter(spans, s -> s.kind = '{k}')))"
        for k in pii.BASE_KINDS
    }
    base_spans = f"filter(spans, s -> {is_in('s.kind', pii.BASE_KINDS)})"
    span_columns = {
        "base_sha256": f"sha2({format_spans(base_spans)}, 256)",
        "spans": format_spans("spans"),
    }
    pii_df = pii.find_personal_data(read_corpus(spark, data_dir))
    return pii_df.selectExpr("doc_id", *to_select_exprs(count_columns | span_columns))


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_log_ratio: float = quality.MIN_LOG_RATIO
) -> DataFrame:
    """Score document quality using heuristic rules and similarity to the corpus's plain prose."""
    docs = read_corpus(spark, data_dir)
    return quality.score_quality(docs, quality.fit_log_ratios(docs), min_log_ratio)


def similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    threshold: float = NNDescentConfig.threshold,
    min_recall: float = RecallConfig.min_recall,
) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and keep the first of each group."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    result = find_embedding_duplicates(
        embeddings, NNDescentConfig(threshold), RecallConfig(min_recall=min_recall)
    )
    return result.groups.selectExpr(
        "*", f"{double_literal(result.recall)} AS audited_recall"
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = CollocationConfig.min_count,
    top: int = CollocationConfig.top,
) -> DataFrame:
    """Rank each language's two- to four-word phrases by association strength."""
    return mine_collocations(
        read_corpus(spark, data_dir), CollocationConfig(min_count=min_count, top=top)
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Align two tokenizers on every document, and report how frequent its links are in the corpus.

    Writes both tokenizers' ids to ``tokens``, and the mapping between them to ``link_counts``.
    """
    tokenizer_pair = TokenizerPair.load(tokenizer, pieces)
    output = Workspace.open(spark, out_dir)
    tokens = output.settle(
        "tokens", alignment.tokenize(read_corpus(spark, data_dir), tokenizer_pair)
    )
    link_counts = output.settle(
        "link_counts", alignment.link_counts(tokens, tokenizer_pair)
    )
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    groups = alignment.token_groups(tokens, tokenizer_pair).selectExpr(
        "* EXCEPT (groups)", digest_expr
    )
    return align(
        groups, alignment.link_support(tokens, tokenizer_pair, link_counts), ["doc_id"]
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *alignment.SUPPORT_SCHEMA,
        "groups_sha256",
        "n_group_links",
    )
