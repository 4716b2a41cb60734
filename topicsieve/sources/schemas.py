"""DDL schemas for the archive tables and for tables shared by several jobs."""

CATALOG = "collection_id string, collection_name string, collection_type string, pattern_words array<string>"

PATTERN_CANDIDATES = (
    "candidate_id bigint, collection_id string, pattern_words array<string>"
)

STOP_WORDS = "word string"

TWEET_LINES = "collection_id string, raw_line string, collected_at timestamp, delivered_at timestamp"

WEBPAGES = "record_id string, collection_id string, url string, fetched_at timestamp, page_text string"

SCORE_LINES = "file_name string, raw_line string"

DOCUMENTS = "record_id string, collection_id string, doc_type string, doc_text string, relevance double"

JUDGMENTS = "record_id string, relevant int, judged_at timestamp"

# Weights are keyed by word, or by hash bucket if `num_features` is set. Imported models are keyed by word and do not
# have the settings that follow `weights`.
MODELS = (
    "model_id bigint, collection_id string, trained_at timestamp, intercept double, "
    "weights array<struct<word string, bucket int, idf double, coefficient double>>, "
    "classifier string, tokens string, num_features int, penalty double, l1_ratio double"
)

BASKETS = "collection_id string, basket array<string>, copies bigint"

ITEMSETS = "collection_id string, items array<string>, freq bigint, n_records bigint"

SCHEMAS_BY_TABLE = {
    "collections": CATALOG,
    "pattern_candidates": PATTERN_CANDIDATES,
    "stop_words": STOP_WORDS,
    "tweet_lines": TWEET_LINES,
    "webpages": WEBPAGES,
    "score_lines": SCORE_LINES,
    "document_store": DOCUMENTS,
    "judgments": JUDGMENTS,
    "saved_models": MODELS,
}
