"""Physical-plan properties the jobs rely on for large inputs."""

from feedsmith.plans import corpus, feed, topic


def explain(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_corpus_scan_prunes_and_pushes(spark, data_root):
    plan = explain(feed.parse_articles_from_tables(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(source_file,articles)" in plan
    assert "GreaterThan(line_no,1)" in plan
    assert "ReadSchema: struct<source_file:string,line_no:bigint,line:string>" in plan
    assert plan.split("== Physical Plan ==")[1].split("\n\n")[0].count("Generate") == 1


def test_grammar_evaluated_once(spark, data_root):
    plan = explain(feed.article_feed_from_tables(spark, f"{data_root}/sf0.001"))
    nodes = [line for line in plan.splitlines() if line.startswith("Output") or line.startswith("Condition")]
    assert sum(line.count("regexp_replace") for line in nodes) == 1


def test_topic_values_parsed_once(spark, data_root):
    for df in (
        topic.decoded_messages(topic.topic_records(spark, f"{data_root}/sf0.001")),
        topic.dedup_redeliveries_from_tables(spark, f"{data_root}/sf0.001"),
    ):
        nodes = [line for line in explain(df).splitlines() if line.startswith(("Output", "Condition", "Arguments"))]
        assert sum(line.count("parseJson") for line in nodes) == 1


def test_reports_aggregate_map_side(spark, data_root):
    plan = explain(corpus.publication_article_counts_from_tables(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
    plan = explain(corpus.top_authors_from_tables(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_copy_check_shuffles_only_candidates(spark, data_root):
    lines = corpus.corpus_lines(spark, f"{data_root}/sf0.001")
    candidates = spark.createDataFrame([("articles1.csv", "articles1.csv"), ("articles2.csv", "articles1.csv")], "source_file string, first_file string")
    shuffled = [line for line in explain(corpus.unlike_first(lines, candidates.hint("broadcast"))).splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("hashpartitioning(source_file" in line and "line_no" in line for line in shuffled)
