"""Test the ML models for held-out accuracy, convergence and recovery of synthetic clusters."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.odd_rows import NOW
from tests.support import (
    get_executed_plan,
    read_json_lines,
    make_rule_tables,
    load_tables,
    table,
    to_sorted_tuples,
)
from zonesift.plans import detection_sql, learning, learning_sql
from zonesift.plans.detection import RuleTables
from zonesift.plans.learning import (
    L2_PENALTY,
    RULES,
    discover_campaigns,
    fit_rule_weights,
    train_and_evaluate,
)
from zonesift.plans.reports import Evidence, get_latest_verdicts
from zonesift.plans.shared_sql import (
    canonical_name_sql,
    latest_per_domain_sql,
    suffix_parts_sql,
)
from zonesift.sources.schemas import DOMAIN_VERDICTS

VERDICTS_SCHEMA = "domain string, is_phishing boolean, decided_at timestamp"


def test_classifier_ranks_held_out_domains_without_label_leakage(
    spark, samples, tmp_path
):
    sample_dir = samples / "sf0.01"
    cutoff = learning.TRAINING_CUTOFF
    verdicts_df = get_latest_verdicts(
        spark.read.schema(DOMAIN_VERDICTS).parquet(
            f"{sample_dir}/domain_verdicts.parquet"
        )
    )
    evidence = load_tables(spark, sample_dir, Evidence)
    tables = load_tables(spark, sample_dir, RuleTables)
    predictions = to_sorted_tuples(
        train_and_evaluate(
            verdicts_df, evidence, tables, str(tmp_path / "a"), cutoff, NOW
        )
    )
    phishing_probs, benign_probs = (
        np.array([prob for _, verdict, prob in predictions if verdict is label])
        for label in (True, False)
    )
    auc = (np.sign(phishing_probs[:, None] - benign_probs).mean() + 1) / 2
    assert auc >= 0.8
    (metrics,) = read_json_lines(tmp_path / "a" / "quality")
    assert (metrics["held_out_names"], metrics["area_under_roc"]) == (
        len(predictions),
        pytest.approx(auc, abs=0.005),
    )

    flipped_df = verdicts_df.withColumn(
        "is_phishing", col("is_phishing") != (col("decided_at") >= lit(cutoff))
    )
    rerun_predictions = to_sorted_tuples(
        train_and_evaluate(
            flipped_df, evidence, tables, str(tmp_path / "b"), cutoff, NOW
        )
    )
    assert [prob for *_, prob in rerun_predictions] == pytest.approx(
        [prob for *_, prob in predictions], abs=1e-6
    )


def test_classifier_scores_all_held_out_domains_even_without_evidence(
    spark, data_dir, duck
):
    verdicts_sql = latest_per_domain_sql(
        "domain_verdicts", "verdict_id", "is_phishing IS NOT NULL"
    )
    held_out = duck.sql(
        f"SELECT domain, is_phishing, true FROM ({verdicts_sql}) WHERE observed_at >= '2025-01-03'"
    ).fetchall()
    assert ("unheard-of.test", True, True) in held_out
    scored_df = learning.phishing_classifier(spark, data_dir)
    assert to_sorted_tuples(
        scored_df, "domain", "is_phishing", col("probability").between(0, 1)
    ) == sorted(held_out, key=repr)


def test_classifier_trained_on_single_class_predicts_smoothed_prior(
    spark, data_dir, tmp_path
):
    evidence = load_tables(spark, data_dir, Evidence)
    tables = load_tables(spark, data_dir, RuleTables)
    verdicts_df = table(
        spark,
        VERDICTS_SCHEMA,
        [("old.test", True, NOW - timedelta(days=9)), ("new.test", False, NOW)],
    )
    scored_df = train_and_evaluate(
        verdicts_df, evidence, tables, str(tmp_path), learning.TRAINING_CUTOFF, NOW
    )
    assert to_sorted_tuples(scored_df) == [("new.test", False, pytest.approx(2 / 3))]


def test_classifier_handles_input_too_large_to_broadcast(
    spark, data_dir, tmp_path, without_broadcast
):
    evidence = load_tables(spark, data_dir, Evidence)
    tables = load_tables(spark, data_dir, RuleTables)
    before_cutoff = NOW - timedelta(days=9)
    verdicts_df = table(
        spark,
        VERDICTS_SCHEMA,
        [
            ("a.test", True, before_cutoff),
            ("b.test", False, before_cutoff),
            ("c.test", False, NOW),
        ],
    )
    scored_df = train_and_evaluate(
        verdicts_df, evidence, tables, str(tmp_path), learning.TRAINING_CUTOFF, NOW
    )
    assert to_sorted_tuples(scored_df, "domain", col("probability").between(0, 1)) == [
        ("c.test", True)
    ]


def test_rule_weights_minimise_loss(spark, data_dir, duck):
    fitted = {
        feature: (np.log(odds), count)
        for feature, odds, count in to_sorted_tuples(
            learning.learned_rule_weights(spark, data_dir)
        )
    }
    weights, counts = np.array([fitted[feature] for feature in (*RULES, "intercept")]).T
    examples = duck.sql(
        f"SELECT {', '.join(RULES)}, 1, is_phishing FROM ({learning_sql.RULE_EXAMPLES})"
    ).fetchall()
    features = np.array(examples, float)[:, :-1]
    labels = np.array(examples, float)[:, -1]
    errors = 1 / (1 + np.exp(-features @ weights)) - labels
    gradient = features.T @ errors / len(errors) + 2 * L2_PENALTY * np.append(
        weights[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-10
    assert list(counts) == list(features.sum(axis=0))


def test_rule_weights_are_empty_for_single_class(spark):
    verdicts_df = table(spark, VERDICTS_SCHEMA, [("porta1.com", True, NOW)])
    assert fit_rule_weights(
        verdicts_df, make_rule_tables(spark, ["portal.com"])
    ).isEmpty()


def test_saved_bigram_model_scores_unseen_labels(spark, tmp_path):
    model_df = learning.fit_char_bigram_model(
        table(spark, "label string", [("banana",), ("bandana",), ("cabana",)])
    )
    model_df.write.parquet(str(tmp_path / "model"))
    unseen_df = table(spark, "label string", [("bana",), ("xq7😀",)])
    surprisal = dict(
        to_sorted_tuples(
            learning.compute_surprisal(
                unseen_df, spark.read.parquet(str(tmp_path / "model"))
            )
        )
    )
    assert 0 < surprisal["bana"] < surprisal["xq7😀"] - 1


def test_discovers_synthetic_campaigns_without_linking_on_shared_host_alone(spark):
    campaigns = {
        campaign: [f"{campaign}{i}.test" for i in range(6)]
        for campaign in ("red", "blue")
    }
    singletons = [f"lone{i}.test" for i in range(60)]
    all_domains = [*campaigns["red"], *campaigns["blue"], *singletons]
    suspect_rows = [
        (name, f"brand{i % 2}.test", 10) for i, name in enumerate(all_domains)
    ]
    suspects_df = table(
        spark, "domain string, best_target string, best_score int", suspect_rows
    )

    def make_log_rows(domains: list[str], **columns) -> list[dict]:
        return [
            {"domain_name": name, "observed_at": NOW, "lookup_id": 1, "probe_id": 1}
            | columns
            for name in domains
        ]

    evidence = Evidence(
        table(
            spark,
            "dns_records",
            [
                {"query_name": name, "ip4_address": "192.0.2.1", "ip_prefix": "p"}
                for name in all_domains
            ],
        ),
        table(
            spark,
            "whois_lookups",
            make_log_rows(campaigns["red"], registrar="Cheap", creation_date=[NOW]),
        ),
        table(
            spark,
            "tls_probes",
            make_log_rows(campaigns["red"][:4], serial_number="1")
            + make_log_rows(campaigns["blue"], serial_number="2"),
        ),
        table(
            spark,
            "http_probes",
            make_log_rows(
                campaigns["red"][3:],
                protocol="https",
                status_code=200,
                body="<title>Prize",
            )
            + make_log_rows(
                campaigns["blue"],
                protocol="https",
                status_code=200,
                body="<title>Parcel",
            ),
        ),
    )
    actual = to_sorted_tuples(
        discover_campaigns(suspects_df, evidence), "domain", "campaign", "campaign_size"
    )
    expected = [
        (name, members[0], 6) for members in campaigns.values() for name in members
    ] + [(name, name, 1) for name in singletons]
    assert actual == sorted(expected, key=repr)


def test_trait_pairs_are_not_recomputed_for_each_use(spark, capsys, without_broadcast):
    domains = [f"name{i}.test" for i in range(60)]
    campaign_domains = domains[:3]
    suspect_rows = [
        (name, "lure.test" if name in campaign_domains else "brand.test")
        for name in domains
    ]
    suspects_df = table(spark, "domain string, best_target string", suspect_rows)
    dns_rows = [
        {"query_name": name, "ip4_address": f"192.0.2.{octet}", "ip_prefix": "p"}
        for name in campaign_domains
        for octet in (1, 2)
    ]
    empty_logs = (table(spark, log_name, []) for log_name in Evidence._fields[1:])
    evidence = Evidence(table(spark, "dns_records", dns_rows * 2), *empty_logs)
    links_df = learning._find_campaign_links(suspects_df, len(domains), evidence)
    assert get_executed_plan(links_df, capsys).count("Generate explode(traits") <= 2
    assert to_sorted_tuples(links_df, "domain", "kinds") == sorted(
        [(name, "hosting+spelling") for name in campaign_domains] * 2
    )


def test_each_suspicious_domain_belongs_to_exactly_one_campaign(spark, data_dir, duck):
    names_sql = f"SELECT DISTINCT {canonical_name_sql('domain')} AS domain FROM ({detection_sql.FOUND_NAMES})"
    pairs_sql = detection_sql.scored_pairs(detection_sql.WATCHED_NAMES, names_sql)
    lexical_suspects_sql = f"""
    SELECT name FROM ({suffix_parts_sql(f"SELECT domain AS name FROM ({names_sql})")})
    WHERE length(name) > 30 AND '.' || suffix IN (SELECT entry FROM config_lists WHERE list_name = 'tlds')"""
    suspicious = duck.sql(
        f"SELECT suspect FROM ({pairs_sql}) UNION {lexical_suspects_sql}"
    ).fetchall()
    actual = to_sorted_tuples(
        learning.campaign_discovery(spark, data_dir),
        "domain",
        "campaign",
        "campaign_size",
        "linked_by",
    )
    assert sorted(row[:1] for row in actual) == sorted(suspicious)
    for _, campaign, size, linked_by in actual:
        members = [
            name for name, row_campaign, *_ in actual if row_campaign == campaign
        ]
        assert (campaign, size, bool(linked_by)) == (
            min(members),
            len(members),
            len(members) > 1,
        )
