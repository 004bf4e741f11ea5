from pyspark.sql.functions import avg, col, lit, when

from tallyard.llm.blocklist import blocklist_rule, fit_blocklist_rule, learn_blocklist
from tallyard.llm.quality import STANDARD_RULES, evaluate_quality, run_cascade
from tallyard.llm.queries import quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_changed_words,
    with_conflicting_columns,
)
from tests.support import by_key, frame, values

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
TOXIC_TEXT = "Grumkin, (ÉCHARD)!"


def test_rejects_frequent_blocked_words_but_allows_isolated_matches(spark):
    abusive = [f"{random_text(1, 198)} {TOXIC_TEXT}", "grumkin grumkin"]
    harmless = [
        f"{random_text(1, 199)} {TOXIC_TEXT}",
        "grumkin",
        "grumkins ungrumkin",
        random_text(2, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate([*abusive, *harmless])))
    )
    result_df = run_cascade(
        docs, [blocklist_rule(["Grumkin", "échard"])], report=["n_blocked_words"]
    )
    assert values(result_df.filter("NOT kept"), "doc_id", "rejected_by") == [
        (0, "blocked_words"),
        (1, "blocked_words"),
    ]
    assert by_key(
        result_df.filter("n_blocked_words > 0"), "doc_id", "n_blocked_words"
    ) == {0: 2, 1: 2, 2: 2, 3: 1}
    assert run_cascade(docs, [blocklist_rule([])]).filter("NOT kept").isEmpty()
    all_rules_df = evaluate_quality(
        docs.filter("doc_id < 5"),
        [*STANDARD_RULES, blocklist_rule(["grumkin", "échard"])],
    )
    assert values(all_rules_df.filter("kept"), "doc_id") == [(2,)]


def test_learns_words_that_distinguish_toxic_documents(spark):
    rows = [
        (seed, f"the - {random_text(seed, 30)} {TOXIC_TEXT if seed < 6 else ''}")
        for seed in range(60)
    ]
    edge_case_rows = [
        (None, TOXIC_TEXT),
        rows[0],
        *enumerate(EDGE_CASE_TEXTS, start=60),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows)).withColumn(
        "toxic", lit("toxic")
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [*((seed, int(seed < 6)) for seed in range(70)), (0, 0), (None, 1), (7, None)],
    )
    assert learn_blocklist(docs, labels) == ["grumkin", "échard"]
    assert learn_blocklist(docs, labels.filter("toxic = 1")) == []
    assert learn_blocklist(docs, frame(spark, LABELS_SCHEMA, [])) == []
    assert learn_blocklist(documents(spark, []), labels) == []


def test_duplicate_toxic_documents_do_not_add_harmless_words_to_blocklist(spark):
    duplicate_text = random_text(999, 400)
    texts = [duplicate_text] * 40 + [
        with_changed_words(duplicate_text, 2, seed) for seed in range(60)
    ]
    texts += [random_text(seed, 30) for seed in range(200)]
    docs = documents(
        spark,
        [
            (doc_id, f"{text} {TOXIC_TEXT * (doc_id < 110)}")
            for doc_id, text in enumerate(texts)
        ],
    )
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 110)) for doc_id in range(300)]
    )
    assert learn_blocklist(docs, labels) == ["grumkin", "échard"]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    rule = blocklist_rule(learn_blocklist(docs, labels.filter(~is_held_out)))
    result_df = run_cascade(docs.join(labels.filter(is_held_out), "doc_id"), [rule])
    rejection_rates = by_key(
        result_df.groupBy("toxic").agg(avg((~col("kept")).cast("int")).alias("share")),
        "toxic",
        "share",
    )
    assert rejection_rates[1] >= 0.8 and rejection_rates[0] <= 0.005


def test_few_labels_per_language_generalise_to_unseen_documents(
    spark, data_root, small_data
):
    train_df = spark.read.parquet(f"{small_data}/documents.parquet")
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    unseen_df = docs.join(labels, "doc_id").join(train_df, "text", "anti")
    result_df = run_cascade(unseen_df, quality_rules(train_df, small_data)[-1:])
    by_kind = result_df.groupBy(
        when(col("toxic") == 1, col("lang")).otherwise("harmless").alias("kind")
    )
    rejection_rates = by_key(
        by_kind.agg(avg((~col("kept")).cast("int")).alias("share")), "kind", "share"
    )
    assert rejection_rates.pop("harmless") <= 0.005
    assert len(rejection_rates) == 4 and min(rejection_rates.values()) >= 0.8


def test_fitted_rule_detects_sparse_unique_word_variants(spark):
    def make_text(seed: int) -> str:
        # Made-up words used as placeholders for variants of a single insult.
        return random_text(seed, 600) + "".join(
            f" Grumkin{seed}{suffix}" for suffix in "abc" if seed % 10 == 0
        )

    docs = with_conflicting_columns(
        documents(
            spark,
            [*((n, make_text(n)) for n in range(80)), *enumerate(EDGE_CASE_TEXTS, -9)],
        )
    )
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(-9, 40)])
    result_df = run_cascade(docs, [fit_blocklist_rule(docs, labels)])
    assert {(n,) for n in range(0, 80, 10)} <= set(
        values(result_df.filter("NOT kept"), "doc_id")
    )
    assert result_df.filter("NOT kept AND doc_id % 10 != 0").isEmpty()
    assert (
        run_cascade(docs, [fit_blocklist_rule(docs, labels.filter("toxic = 1"))])
        .filter("NOT kept")
        .isEmpty()
    )
