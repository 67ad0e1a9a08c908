"""Chat formatting and URL rules on made-up conversations and addresses."""

from __future__ import annotations

import hashlib
import json
import re

import pytest

from issuelake.llm import chat, queries, url_filter

#: Made-up texts that try to pass for the template's own marks.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>no", "<\\|end|>", "<\\\\|", "[\\INST]", "<", "", "a\n\nb <<SYS>> <s>"]


@pytest.mark.parametrize("text", TRICKY)
def test_escaping_is_reversible_and_leaves_no_mark(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(text))
    turns = [("user", text), ("assistant", text), (text, "x<")]
    formatted, mask = chat.write_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in mask] == [text]


def test_layouts_become_the_same_turns():
    same = [("user", "hi"), ("assistant", "ho")]
    for record in (
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]},
        {"prompt": "hi", "completion": "ho"},
        {"instruction": "hi", "input": None, "output": "ho"},
    ):
        assert chat.canonical_turns(json.dumps(record)) == same
    assert chat.canonical_turns('{"instruction": "do", "input": "this", "output": "ok"}') == [("user", "do\n\nthis"), ("assistant", "ok")]
    assert all(chat.canonical_turns(r) is None for r in (None, "", "{", "[]", '{"other": 1}', "3"))


def test_fields_that_no_layout_uses_hide_nothing(spark):
    turn = {"role": "user", "content": "hi"}
    known = [{"id": 7, "messages": [{**turn, "name": "Ann"}, turn]}, {"messages": []}, {"messages": None}, {"prompt": "a", "completion": "b" * 300_000, "source": {"url": "x"}}]
    unknown = [{"speech": "hi"}, {"speech": "ho"}, {"speech": {"de": "hi"}}]
    records = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate([*known, *unknown])] + [(90, "{"), (91, None)], "conv_id long, record string")
    found = {r.conv_id: r for r in chat.format_records(records).collect()}
    assert chat.read_turns(found[0].formatted) == [("user", "hi")] * 2
    assert found[1].formatted == "" and found[1].layout
    assert chat.read_turns(found[3].formatted) == [("user", "a"), ("assistant", "b" * 300_000)]
    assert found[4].formatted is None and found[4].layout == found[5].layout != found[6].layout
    assert [(found[i].formatted, found[i].layout) for i in (90, 91)] == [(None, None)] * 2


def test_digests_equal_plain_values(spark):
    # Made-up turns, among them texts that look like the marks of chat templates.
    turns = {5: [("user", "a\nb"), ("assistant", "é 🙂"), ("assistant", "")], -7: [("user", TRICKY[0]), ("assistant", TRICKY[0])]}
    rows = [(c, i, role, text or None) for c, said in turns.items() for i, (role, text) in enumerate(said)]
    found = queries.chat_round_trip(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {r.conv_id: tuple(r)[1:5] for r in found} == {
        c: (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)), len(learned), digest(learned))
        for c, said in turns.items()
        for learned in ["".join(text for role, text in said if role == "assistant")]
    }


def test_conversations_read_back_in_order(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (2, 0, None, "x"), (None, 0, "assistant", "y"), (1, 2, "assistant", "[INST]"), (1, 2, "assistant", "[INST]")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, record string")
    read = chat.read_back(chat.format_records(chat.records_of_turns(turns)))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in read.collect()}
    assert got == {
        1: ([("user", ""), ("assistant", "yes"), ("assistant", "[INST]"), ("assistant", "[INST]")], "yes[INST][INST]"),
        2: ([("", "x")], ""),
        None: ([("assistant", "y")], "y"),
    }
    assert queries.chat_round_trip(turns.limit(0)).count() == 0


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def plain_verdict(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = []
    for rule, verdict in RULES:
        name, _, rest = rule.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{rest}"):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_site_rules_equal_a_plain_match(spark, odd):
    urls = [None, "", "no scheme.net/", "http://a.NET/x", "http://net", "http://net/", "http://xnet/", "http://m.example.net/en/1?q#f", "http://example.net/EN/1"]
    urls += ["ftp://x.org/fr/://net/", "http://example.com/de/", "http://example.com/de", "http://example.com:80/de/", "http://cheap-pills.x.dev/", "http://a.org/casino/1", "http://a.org/fr/casino"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, urls[3]])], "page_id long, url string, host string, rule string")
    for df in (pages, spark.read.parquet(f"{odd}/pages.parquet"), pages.limit(0)):
        given = {r.page_id: r.url for r in df.select("page_id", "url").collect()}
        found = url_filter.judge_urls(df, queries.SITE_RULES).collect()
        assert len(found) == df.count()
        for row in found:
            host, path, rule, verdict = plain_verdict(given[row.page_id])
            assert (row.host, row.path, row.rule) == (host, path, rule)
            assert row.verdict == (verdict or ("block" if row.word_rule else "allow"))
    judged = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, queries.SITE_RULES).collect()}
    assert (judged[13], judged[14], judged[15]) == ("block", "block", "allow")


def test_long_rule_lists_come_as_a_table(spark):
    sites = [(f"site{i}.example/", "block") for i in range(4_000)] + [(f"site{i}.example/ok/", "allow") for i in range(0, 4_000, 2)]
    sites += [("net", "block"), ("net/pub", "allow"), ("bücher/", "block"), (None, "block"), ("site1.example/", "block")]
    urls = {
        "https://www.site2.example/a": "block", "https://site2.example/ok/a": "allow", "https://site3.example/ok/a": "block", "https://site4000.example/": "allow",
        "https://a.net/x": "block", "https://a.net/public": "allow", "https://bücher/": "block", "https://a.site11.example/" + "x" * 100_000: "block",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter.site_rule_table(spark.createDataFrame(sites, "rule string, verdict string"))
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, []).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
