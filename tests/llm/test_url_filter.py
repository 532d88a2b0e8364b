import random

from hexloom.llm.queries import URL_RULES
from hexloom.llm.url_filter import classify_urls, label_by_keywords, train_url_model
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: int) -> list[tuple]:
    """Generate synthetic labelled URLs, with a keyword in the host or path that identifies the blocked ones."""
    rng, rows = random.Random(seed), []
    for i in range(300):
        host, path = generate_text(rng, 2).split()
        keyword = rng.choice(
            ["casino", "pills", "loans"] if i % 2 else ["wiki", "news", "docs"]
        )
        url = rng.choice(
            [
                f"https://{host}{keyword}.test/{path}",
                f"http://{host}.test/{keyword}-{path}/{i}",
            ]
        )
        rows.append((url, i % 2 == 1))
    return rows


def test_rules_and_parsing_handle_edge_case_urls(spark):
    long_path = "/é" * 50_000
    cases = [
        (
            "http://A.Example.NET/en/1?x=/de/#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net?/b", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "a?b://example.com/de/x://y\nz",
            "example.com",
            "/de/x://y\nz",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (f"http://a.test{long_path}", "a.test", long_path, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    untrained_model = train_url_model(table(spark, [], LABELLED_URL_SCHEMA))
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url string")
    )
    assert_same_rows(
        classify_urls(pages_df, untrained_model, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )
    assert classify_urls(pages_df.limit(0), untrained_model).isEmpty()


def test_model_is_accurate_on_held_out_urls(spark):
    edge_case_rows = [(None, True), ("http://a.test/", None), ("", False)]
    model = train_url_model(
        table(spark, make_labelled_urls(0) * 2 + edge_case_rows, LABELLED_URL_SCHEMA)
    )
    verdicts_df = classify_urls(
        table(spark, make_labelled_urls(1), LABELLED_URL_SCHEMA), model
    )
    assert verdicts_df.where("blocked = (verdict = 'block')").count() >= 294


def test_keyword_labelling_matches_only_whole_words_in_host_and_path(spark):
    # These URLs are synthetic test data.
    cases = [
        ("http://Big-CASINO7.test/", True),
        ("http://a.test/x/poker.html", True),
        ("http://a.test/x/poker.html", True),
        (f"http://a.test/{'é/' * 50_000}xxx", True),
        ("http://specialist.test/spills", False),
        ("http://a.test/?q=casino#poker", False),
        ("casino", False),
        ("", False),
        (None, False),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url string")
    )
    assert_same_rows(label_by_keywords(pages_df), cases)
    assert (
        label_by_keywords(pages_df, []).where("blocked").isEmpty()
        and label_by_keywords(pages_df.limit(0)).isEmpty()
    )


def test_model_trained_on_keyword_labels_detects_embedded_keywords(spark):
    # These URLs are synthetic. Every other host contains the keyword, but it is a separate word only in the training set.
    def make_urls_df(seed: int, separator: str):
        rng = random.Random(seed)
        rows = [(generate_text(rng, 3).split(), i % 2 == 1) for i in range(400)]
        urls = [
            (
                f"http://a{prefix}{separator}{'casino' if blocked else suffix}.test/{path}",
                blocked,
            )
            for (prefix, suffix, path), blocked in rows
        ]
        return table(spark, urls, LABELLED_URL_SCHEMA)

    held_out_df = make_urls_df(1, "x")
    assert label_by_keywords(held_out_df).where("blocked").isEmpty()
    verdicts_df = classify_urls(
        held_out_df, train_url_model(label_by_keywords(make_urls_df(0, "-")))
    )
    assert verdicts_df.where("blocked = (verdict = 'block')").count() >= 392


def test_model_trained_on_single_class_predicts_that_class(spark):
    labelled_df = table(spark, [("http://a.test/", True)], LABELLED_URL_SCHEMA)
    assert (
        classify_urls(labelled_df, train_url_model(labelled_df)).first().verdict
        == "block"
    )
