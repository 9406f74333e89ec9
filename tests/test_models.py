"""Tests for the default and customer risk models, using holdout data and NumPy references."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendspark.ml import customer_model, default_model
from lendspark.ml.forests import ProbabilityForests
from lendspark.ml.splits import holdout_condition, validation_condition
from lendspark.operators import defaults, silver
from lendspark.plans import customer_risk, default_risk
from lendspark.plans.book import LoanBook
from lendspark.sources.store import ML, REPORTS, Store
from lendspark.streaming.monitors import stream_application_scoring
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    run_report_sql,
    create_df,
    write_landing_files,
    collect_records,
    stop_after_publishing,
)

TRAINING_SCHEMA = """
    application_id string, loan_amount decimal(15,2), loan_term_months int,
    interest_rate decimal(5,2), credit_score int, risk_tier string, loan_product string,
    is_default int
"""


def table(df):
    return pd.DataFrame(collect_records(df))


def pairwise_auc(labels, scores):
    diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(diffs).mean() + 1) / 2


def generate_loans_df(spark, label_fn):
    rng = random.Random(3)
    loans = [
        {
            "application_id": f"A{i}",
            "loan_amount": rng.randint(1, 10**6),
            "loan_term_months": rng.choice([12, 24, 36, 48]),
            "credit_score": rng.randint(300, 950),
            "risk_tier": "Low",
            "loan_product": rng.choice("ABCD"),
        }
        for i in range(2_000)
    ]
    return create_df(
        spark,
        TRAINING_SCHEMA,
        [{**x, "is_default": int(label_fn(x, rng))} for x in loans],
    )


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    """Return a store populated by running the default classifier job on the sample data."""
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    default_risk.loan_default_classifier(spark, sample, store.root)
    return store


@pytest.fixture(scope="module")
def predictions(trained):
    return trained.table(ML, "loan_default_predictions").read()


def test_every_training_row_is_stored_and_scored(sample, trained, predictions):
    expected = run_report_sql("default_training_set", sample)
    scored_pdf = table(predictions)

    assert_same_rows(trained.table(ML, "default_training_set").read(), expected)
    assert_same_rows(predictions.select(*defaults.TRAINING_COLUMNS), expected)
    assert scored_pdf.default_probability.between(0, 1, inclusive="neither").all()
    assert (
        (scored_pdf.default_probability > 0.5) == (scored_pdf.predicted_class == "1")
    ).all()


def test_holdout_auc_exceeds_credit_score_baseline(predictions):
    scored_pdf = table(predictions)
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]

    assert 0.15 <= scored_pdf.is_holdout.mean() <= 0.25
    assert (
        scored_pdf.groupby("application_id", dropna=False).is_holdout.nunique().max()
        == 1
    )
    baseline_auc = pairwise_auc(holdout_pdf.is_default, -holdout_pdf.credit_score)
    assert (
        pairwise_auc(holdout_pdf.is_default, holdout_pdf.default_probability)
        > baseline_auc
    )


def test_saved_model_reproduces_stored_scores(trained, predictions):
    model = ProbabilityForests.load(trained.model("loan_default"))
    loans_df = predictions.drop("default_probability", "predicted_class")

    rescored_df = default_model.predict(model, loans_df)

    assert Counter(rescored_df.collect()) == Counter(predictions.collect())


def test_fit_is_independent_of_holdout_rows_and_row_order(predictions):
    loans_df = predictions.drop("default_probability", "predicted_class")
    shuffled_train_df = loans_df.where("NOT is_holdout").repartition(5, "credit_score")

    rescored_df = default_model.predict(default_model.fit(shuffled_train_df), loans_df)

    assert Counter(rescored_df.collect()) == Counter(predictions.collect())


def test_reports_on_new_store_train_same_model_once(spark, sample, store, trained):
    default_risk.feature_importance(spark, sample, store)
    actual_df = default_risk.top_default_risks(spark, sample, store)

    expected_df = trained.table(REPORTS, "top_default_risks").read()
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert Store(spark, store).model("loan_default").numbers() == [1]


def test_classifier_metrics_match_reference_calculation(
    spark, sample, trained, predictions
):
    (metrics,) = collect_records(
        default_risk.classifier_metrics(spark, sample, trained.root)
    )

    holdout_pdf = table(predictions.where("is_holdout"))
    confusion_counts = Counter(zip(holdout_pdf.is_default, holdout_pdf.predicted_class))
    tp, fp, fn, tn = (
        confusion_counts[key] for key in ((1, "1"), (0, "1"), (1, "0"), (0, "0"))
    )
    assert [metrics[name] for name in ("tp", "fp", "fn", "tn")] == [tp, fp, fn, tn]
    assert metrics["accuracy"] == pytest.approx((tp + tn) / len(holdout_pdf))
    assert metrics["f1_score"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    auc = pairwise_auc(holdout_pdf.is_default, holdout_pdf.default_probability)
    assert metrics["auc"] == pytest.approx(auc)


def test_reports_match_predictions(spark, sample, trained, predictions):
    scored_pdf = table(predictions)

    top_pdf = table(
        default_risk.top_default_risks(spark, sample, trained.root)
    ).sort_values("row_no")
    expected_pct = 100 * scored_pdf.default_probability.nlargest(20)
    assert list(top_pdf.default_probability_pct) == pytest.approx(
        list(expected_pct), abs=0.05001
    )

    summary_pdf = table(default_risk.prediction_summary(spark, sample, trained.root))
    totals_pdf = summary_pdf.groupby("is_total")[
        ["scored_loans", "predicted_defaults"]
    ].sum()
    assert (
        totals_pdf.to_numpy().tolist()
        == [[len(scored_pdf), (scored_pdf.predicted_class == "1").sum()]] * 2
    )

    drift = collect_by_key(
        default_risk.prediction_drift(spark, sample, trained.root), "application_month"
    )
    assert sum(row["scored_loans"] for row in drift.values()) == len(scored_pdf)
    for month, month_pdf in scored_pdf.groupby("application_month"):
        expected_drift = (
            month_pdf.default_probability.mean() - scored_pdf.default_probability.mean()
        )
        assert drift[month]["drift"] == pytest.approx(expected_drift)
        assert drift[month]["default_rate"] == pytest.approx(
            month_pdf.is_default.mean()
        )


@pytest.mark.parametrize(
    "name",
    [
        "classifier_metrics",
        "feature_importance",
        "top_default_risks",
        "prediction_summary",
    ],
)
def test_classifier_job_writes_reports(spark, sample, trained, name):
    report_df = getattr(default_risk, name)(spark, sample, trained.root)

    assert_same_rows(trained.table(REPORTS, name).read(), collect_records(report_df))


@pytest.mark.parametrize(
    "feature, value", [("loan_term_months", 24), ("loan_product", "C")]
)
def test_perfect_predictor_ranks_first_in_feature_importance(spark, feature, value):
    loans_df = generate_loans_df(spark, lambda loan, _: loan[feature] == value)

    ranking = collect_by_key(
        default_model.feature_importance(spark, default_model.fit(loans_df)), "feature"
    )

    assert ranking[feature]["importance_rank"] == 1
    assert (
        ranking["risk_tier"]["importance"]
        == ranking["interest_rate"]["importance"]
        == 0
    )
    assert sum(row["importance"] for row in ranking.values()) == pytest.approx(1)


def test_model_learns_rare_category_of_high_cardinality_feature(spark):
    loan_index = F.substring("application_id", 2, 9).cast("int")
    is_rare = loan_index < 7
    loans_df = generate_loans_df(spark, lambda *_: False).withColumns(
        {
            "loan_product": F.when(is_rare, "rare").otherwise(
                (loan_index % 199).cast("string")
            ),
            "is_default": is_rare.cast("int"),
        }
    )

    model = default_model.fit(loans_df)

    assert (
        default_model.feature_importance(spark, model).first().feature == "loan_product"
    )
    unseen_df = loans_df.withColumn("loan_product", F.lit("new"))
    flagged_df = default_model.predict(model, loans_df.union(unseen_df)).where(
        "predicted_class = '1'"
    )
    assert column(flagged_df, "loan_product") == ["rare"] * 7


def test_final_fit_includes_validation_rows(spark):
    is_validation = validation_condition("application_id")
    loans_df = generate_loans_df(spark, lambda *_: False).withColumns(
        {
            "loan_term_months": F.when(is_validation, 99).otherwise(12),
            "is_default": is_validation.cast("int"),
        }
    )

    scored_pdf = table(default_model.predict(default_model.fit(loans_df), loans_df))

    probabilities = scored_pdf.groupby("is_default").default_probability
    assert probabilities.min()[1] > probabilities.max()[0] + 0.3


def test_probabilities_match_default_rates_with_few_distinct_feature_vectors(spark):
    low_risk = (1_000, 12, 5, 900, "Low", "A")
    high_risk = (90_000, 48, 15, 400, "High", "B")
    rows = (
        [(*low_risk, 0)] * 900
        + [(*low_risk, 1)] * 100
        + [(*high_risk, 0)] * 200
        + [(*high_risk, 1)] * 800
    )
    loans_df = create_df(
        spark, TRAINING_SCHEMA, [(f"A{i}", *row) for i, row in enumerate(rows)]
    )

    scored_pdf = table(default_model.predict(default_model.fit(loans_df), loans_df))

    probability_by_tier = (
        scored_pdf.groupby("risk_tier").default_probability.mean().to_dict()
    )
    assert probability_by_tier == pytest.approx({"Low": 0.1, "High": 0.8}, abs=0.05)


def test_higher_positive_class_weight_predicts_more_defaults(spark):
    loans_df = generate_loans_df(
        spark, lambda loan, rng: rng.random() < (950 - loan["credit_score"]) / 2_000
    )

    unweighted_count, weighted_count = (
        default_model.predict(default_model.fit(loans_df, [3], weight), loans_df)
        .where(F.col("predicted_class") == "1")
        .count()
        for weight in (1, 5)
    )

    assert weighted_count > unweighted_count + 500


@pytest.mark.parametrize("hot_id", ["3", "7", "11", "12", "15", None])
def test_holdout_fraction_stays_near_20_percent_with_skewed_key(spark, hot_id):
    row_id = F.col("id")
    ids_df = spark.range(1_500).select(
        F.when(row_id < 1_000, row_id.cast("string")).otherwise(hot_id)
    )
    keys_df = ids_df.toDF("key")

    assert (
        0.15 <= keys_df.where(holdout_condition(keys_df, "key")).count() / 1_500 <= 0.25
    )


def test_streaming_scores_match_batch_scores_from_saved_model(spark, tmp_path, trained):
    tables = generate_edge_case_tables()
    applications = tables.pop("raw_loan_applications")
    landing_dir = write_landing_files(
        tmp_path / "landing", **tables, raw_loan_applications=applications[::3]
    )
    stream_application_scoring(spark, landing_dir, trained.root)
    write_landing_files(landing_dir, raw_loan_applications=applications[1::3])
    with stop_after_publishing("application_scores"), pytest.raises(
        StreamingQueryException
    ):
        stream_application_scoring(spark, landing_dir, trained.root)
    write_landing_files(landing_dir, raw_loan_applications=applications[2::3])

    streamed_df = stream_application_scoring(spark, landing_dir, trained.root)

    model = ProbabilityForests.load(trained.model("loan_default"))
    pending_df = silver.filter_pending(LoanBook(spark, landing_dir).applications())
    assert_same_rows(
        streamed_df,
        collect_records(default_model.screen_applications(model, pending_df)),
    )
    assert streamed_df.count() == pending_df.count()
    assert trained.model("loan_default").numbers() == [1]
    for row in collect_records(streamed_df):
        is_scored = None not in (row["credit_score"], row["risk_tier"])
        assert row["is_scored"] == is_scored == (row["default_probability"] is not None)
        assert row["needs_review"] == (
            not is_scored or row["default_probability"] > 0.5
        )


def test_scoring_with_unknown_model_name_raises_instead_of_training(
    spark, awkward, trained
):
    with pytest.raises(FileNotFoundError, match="no model"):
        stream_application_scoring(
            spark, awkward, trained.root, model_name="loan_defualt"
        )


def test_monthly_retrain_does_not_leak_future_data(spark, awkward, store, tmp_path):
    retrain = default_risk.default_model_monthly_retrain
    stats_by_month = collect_by_key(retrain(spark, awkward, store), "model_month")

    loans = [x for x in run_report_sql("labelled_loans", awkward) if x["decision_date"]]
    late_fees = [
        x
        for x in run_report_sql("silver_transactions", awkward)
        if x["is_late_payment"]
    ]
    assert (
        sorted(stats_by_month)
        == sorted({x["decision_date"].replace(day=1) for x in loans})[-3:]
    )
    for month, row in stats_by_month.items():
        training_ids = [
            x["application_id"] for x in loans if x["decision_date"] < month
        ]
        late_ids = {
            x["loan_id"]
            for x in late_fees
            if (x["transaction_date"] or date.max) < month
        } - {None}
        assert row["training_rows"] == len(training_ids)
        assert row["training_defaults"] == sum(
            loan_id in late_ids for loan_id in training_ids
        )
        assert row["scored_loans"] == sum(
            x["decision_date"].replace(day=1) == month for x in loans
        )
        assert 0 < row["avg_probability"] < 1
        assert Store(spark, store).model(f"loan_default_{month:%Y_%m}").current()

    scores_table = Store(spark, store).table(ML, "loan_default_monthly_scores")
    original_scores = collect_records(scores_table.read())
    first_month = min(stats_by_month)
    tables = generate_edge_case_tables()
    prior_txns = [
        x
        for x in tables["raw_transactions"]
        if (x["transaction_date"] or date.max) < first_month
    ]
    truncated_source = write_landing_files(
        tmp_path / "landing", **tables | {"raw_transactions": prior_txns}
    )
    rerun_df = retrain(spark, truncated_source, store, months=1, through=first_month)
    assert_same_rows(rerun_df, [stats_by_month[first_month]])
    assert_same_rows(scores_table.read(), original_scores)


def test_monthly_retrain_requires_both_classes_in_prior_data(spark, tmp_path):
    decision_dates = [date(2024, 1, 5), date(2024, 3, 5)]
    landing_dir = write_landing_files(
        tmp_path,
        raw_loan_applications=[
            {"application_id": "A", "status": "Approved", "decision_date": day}
            for day in decision_dates
        ],
        raw_risk_assessments=[
            {"application_id": "A", "credit_score": 700, "risk_tier": "Low"}
        ],
        raw_transactions=[],
    )

    monthly_stats_df = default_risk.default_model_monthly_retrain(spark, landing_dir)

    assert sorted(monthly_stats_df.collect()) == [
        (date(2024, 1, 1), 0, 0, 1, None),
        (date(2024, 3, 1), 1, 0, 1, None),
    ]


def test_empty_loan_book_produces_constant_model(spark, empty, store):
    assert default_risk.loan_default_classifier(spark, empty, store).count() == 0
    assert (
        column(default_risk.feature_importance(spark, empty, store), "importance")
        == [0] * 6
    )
    summary_df = default_risk.prediction_summary(spark, empty, store)
    assert summary_df.collect() == [(True, None, 0, 0, None)]
    assert column(default_risk.classifier_metrics(spark, empty, store), "auc") == [None]


def test_customer_model_outperforms_class_priors_on_holdout(spark, large_sample, store):
    scored_pdf = table(customer_risk.customer_risk_model(spark, large_sample, store))

    borrowers = [
        x for x in run_report_sql("gold_customer_360", large_sample) if x["total_loans"]
    ]
    assert sorted(scored_pdf.customer_id) == sorted(x["customer_id"] for x in borrowers)
    categories, probability_cols = zip(*customer_model.PROBABILITY_COLUMNS.items())
    probabilities = scored_pdf[list(probability_cols)].to_numpy()
    is_holdout = scored_pdf.is_holdout.to_numpy()
    y_true = np.equal.outer(
        scored_pdf.customer_risk_category.to_numpy(), categories
    ).astype(float)
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert list(scored_pdf.predicted_category) == [
        categories[i] for i in probabilities.argmax(axis=1)
    ]
    assert 0.15 <= is_holdout.mean() <= 0.25
    priors = y_true[~is_holdout].mean(axis=0)
    assert ((probabilities - y_true)[is_holdout] ** 2).mean() < (
        (priors - y_true[is_holdout]) ** 2
    ).mean()

    metrics_df = customer_risk.customer_risk_metrics(spark, large_sample, store)
    stored_df = Store(spark, store).table(REPORTS, "customer_risk_metrics").read()
    assert_same_rows(metrics_df, collect_records(stored_df))
    report = collect_by_key(metrics_df, "customer_risk_category")
    actual = scored_pdf.customer_risk_category[is_holdout]
    predicted = scored_pdf.predicted_category[is_holdout]
    is_correct = actual == predicted
    low_risk_row = report["Low Risk"]
    assert low_risk_row["accuracy"] == pytest.approx(is_correct.mean())
    assert low_risk_row["precision_score"] == pytest.approx(
        is_correct[predicted == "Low Risk"].mean()
    )
    assert low_risk_row["recall_score"] == pytest.approx(
        is_correct[actual == "Low Risk"].mean()
    )
    assert sum(row["correct_count"] for row in report.values()) == is_correct.sum()
    assert [row["holdout_customers"] for row in report.values()] == [
        is_holdout.sum()
    ] * 3
