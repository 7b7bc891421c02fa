"""URL rules, token counts, personal data, WARC, packing and mixing on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm import mixing, packing, personal_data, token_counts, tokens, url_rules, warc
from shelfline.llm.queries import URL_RULES, corpus_token_counts, tokenizer_file
from shelfline.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tokens int"
TEXTS = ["Some words, and 'others' it's 12.5%!", None, "", "É e\u0301 \u00a0x\ty\r\n<|endoftext|> z", "Some words, and 'others' it's 12.5%!", "long " * 9000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 0) for i, t in enumerate(texts)], DOCS)


@lru_cache
def ids(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_maintained_rules_and_odd_urls(spark):
    urls = ["http://a.Example.ORG/en/12", "https://example.org/en/2", "http://b.com/de/x?y", "http://b.com/fr/", "http://badexample.org/es/", None,
            "no scheme", "x://org?://com/de/", "http://example.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "url string, rejected boolean")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, none, URL_RULES).collect()}
    assert rows == {0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/en/2", "org/", "allow"),
                    2: ("b.com", "/de/x", "com/de/", "block"), 3: ("b.com", "/fr/", "com/fr/", "allow"), 4: ("badexample.org", "/es/", "org/", "allow"),
                    5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("org", "", None, "allow"), 8: ("example.org", "", None, "allow")}


def test_mined_rules_find_bad_combinations(spark):
    urls = [(f"http://h{i % 7}.net/{a}/{b}", a == "pills" and b == "cheap") for i in range(60) for a in ("pills", "news") for b in ("cheap", "good")]
    labelled = spark.createDataFrame(urls, "url string, rejected boolean")
    pages = spark.createDataFrame([(1, "http://new.net/pills/cheap/9"), (2, "http://new.net/pills/good"), (3, "http://new.net/news/cheap")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, labelled, []).collect()} == {1: "block", 2: "allow", 3: "allow"}


@pytest.mark.parametrize("pages", [60, 3000])
def test_mined_rules_hold_on_other_pages(spark, pages):
    """Pages below one folder are mostly rejected, others seldom; labels without a pattern make next to no rules."""
    draw = random.Random(8)
    urls = [f"http://h{draw.randrange(9)}.net/{draw.choice('abcdef')}x/{draw.choice(['offers', 'news', 'help'])}/{i}" for i in range(2 * pages)]
    known, other = urls[:pages], urls[pages:]
    asked = spark.createDataFrame(list(enumerate(other)), "page_id long, url string")

    def blocked(is_bad):
        labelled = spark.createDataFrame([(u, is_bad(u)) for u in known], "url string, rejected boolean")
        return {other[r["page_id"]] for r in url_rules.judge_urls(asked, labelled, []).filter("verdict = 'block'").collect()}
    bad = {u for u in other if "/offers/" in u}
    assert blocked(lambda u: draw.random() < (0.97 if "/offers/" in u else 0.02)) == bad
    assert len(blocked(lambda u: draw.random() < 0.4)) <= 0.01 * pages


def test_token_ledger(spark):
    counted = token_counts.count_tokens(frame(spark, TEXTS), tokenizer_file()).cache()
    assert {r["doc_id"]: r["tokens"] for r in counted.collect()} == {i: len(ids(t)) for i, t in enumerate(TEXTS)}
    ledger = token_counts.TokenLedger(spark, work_root(spark, "ledger"))
    assert ledger.totals().count() == 0
    assert ledger.commit("first", token_counts.changes(after=counted)) and not ledger.commit("first", token_counts.changes(after=counted))
    total = lambda: [tuple(r) for r in ledger.totals().select("source", "lang", "documents", "tokens").collect()]
    sizes = [len(ids(t)) for t in TEXTS]
    assert total() == [(None, "en", 6, sum(sizes))]
    ledger.commit("copies", token_counts.repeated_copies(counted))
    assert total() == [(None, "en", 4, sum(sizes) - sizes[0])]
    revised = counted.filter("doc_id = 3")
    ledger.commit("revision", token_counts.changes(before=revised, after=revised.withColumn("tokens", revised["tokens"] + 5)))
    assert total() == [(None, "en", 4, sum(sizes) - sizes[0] + 5)]


def test_token_counts_hold_every_document(spark, tmp_path):
    """A text that two sources hold counts for both, and once among distinct texts."""
    rows = [(1, "one two three", "en", "a"), (2, "one two three", "en", "b"), (3, "one two three", "en", "b"), (4, "other", "en", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    n, other = len(ids("one two three")), len(ids("other"))
    got = {r["source"]: (r["documents"], r["tokens"], r["distinct_documents"], r["distinct_tokens"]) for r in corpus_token_counts(spark, str(tmp_path)).collect()}
    assert got == {"a": (1, n, 1, n), "b": (2, 2 * n, 0, 0), None: (1, other, 1, other)}


def test_patterns_and_masks(spark):
    text = "é mail a.b@c.example.org, x@y; 10.0.0.255 and 10.0.0.256 card 4111 1111-1111 1111 or 4111111111111112 call +1 (555) 010-9999 now"
    found = {k: [text[a:b] for a, b in s] for k, s in personal_data.pattern_spans(text).items()}
    assert found == {"email": ["a.b@c.example.org"], "ip": ["10.0.0.255"], "card": ["4111 1111-1111 1111"], "phone": ["+1 (555) 010-9999"]}
    docs = frame(spark, [text, None, "", "9" * 50_000, "a" * 100_000 + "@"])
    field = personal_data.SegmentField()
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert (rows[0]["n_email"], rows[0]["n_ip"], rows[0]["n_card"], rows[0]["n_phone"]) == (1, 1, 1, 1) and rows[1]["spans"] == rows[3]["spans"] == ""
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[0]["text"].startswith("é mail [email], x@y; [ip] and") and masked[0]["n_chars"] == len(masked[0]["text"]) and masked[1]["text"] is None


def test_no_address_is_listed_twice():
    """Made-up addresses without spaces, then one more, which the field would find again."""
    class EveryLastPiece(personal_data.SegmentField):
        def decode(self, text, run):
            return [("email", len(run) - 1, len(run) - 1)]
    text = ",".join(f"a{i}@b.example" for i in range(40)) + " last@b.example and more@b"
    every = personal_data.all_spans(text, EveryLastPiece())[1]["email"]
    assert len(every) == len(set(every)) == 42 and text[slice(*every[-1])] == "more@b"


def test_field_learns_what_patterns_miss(spark):
    """Invented numbers and keys: phone numbers with a plus sign train the field to find those without."""
    draw = random.Random(5)
    number = lambda: f"({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}"
    texts = [f"call +1 {number()} now, item {draw.randint(1, 99)} token = \"{hashlib.sha1(bytes([i])).hexdigest()}\" of {draw.randint(1000, 2030)}" for i in range(200)]
    field = personal_data.train_field(frame(spark, texts))
    found = lambda text: {k: [text[a:b] for a, b in s] for k, s in personal_data.all_spans(text, field)[1].items() if s}
    held_out = [f"ring 1 {number()} today" for _ in range(40)]
    assert sum("phone" in found(t) for t in held_out) >= 36
    assert found("in 1998 we sold 12 of 40") == {}
    assert "secret" in found(f'token = "{hashlib.sha1(b"new").hexdigest()}" end')


def test_field_learns_a_kind_that_comes_late(spark, monkeypatch):
    """Invented keys that only the last few texts hold."""
    monkeypatch.setattr(personal_data, "MAX_TRAINING_TEXTS", 100)
    key = lambda i: hashlib.sha1(bytes([i])).hexdigest()
    texts = [f"item {i} of {i * 7}" for i in range(600)] + [f'token = "{key(i)}" end' for i in range(30)]
    docs = frame(spark, texts).coalesce(1)
    field = personal_data.train_field(docs)
    text = f'token = "{key(99)}" end'
    assert [text[a:b] for a, b in personal_data.all_spans(text, field)[1]["secret"]] == [key(99)]
    assert personal_data.train_field(docs.orderBy(F.desc("doc_id"))).weights == field.weights


def test_archives_round_trip(spark):
    same = "<p>equal page</p>" * 10
    pages = [(5, "http://a/é b", same), (3, None, same), (3, "http://c\n", same), (7, "http://d", "short"), (8, "http://e", "short"), (9, "http://f", None), (None, "http://g", "ü\r\n\r\n" * 40_000)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    assert len(rows) == len(pages)
    got = sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows), key=str)
    first = False
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        again = html == same and (page_id == 5 or first)
        first |= page_id == 3
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert got == sorted(expected, key=str)


def check_packing(pieces, texts, limits):
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        documents[p["doc_id"]].append(p)
    for group in sequences.values():
        at = 0
        for p in sorted(group, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= limits.tokens and len(group) <= limits.segments and sum(p["loss_tokens"] for p in group) <= limits.loss_tokens
    for doc_id, text in enumerate(texts):
        own, at = [*ids(text), packing.END_ID], 0
        for p in sorted(documents[doc_id], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(own)
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own[at:at + p["length"]]))
            at += p["length"]
        assert at == len(own)
    return {k: sum(p["length"] for p in g) for k, g in sequences.items()}


def test_packing_holds_every_token_once(spark):
    texts = TEXTS + ["word " * n for n in (1, 50, 3000, 5000, 4095, 700)]
    sizes = check_packing(packing.pack(frame(spark, texts).coalesce(1), tokenizer_file()).collect(), texts, packing.Limits())
    padding = sum(4096 - n for n in sizes.values() if n & (n - 1))
    assert padding < 0.02 * sum(sizes.values())


def test_special_tokens_count_only_as_they_are_written(spark):
    """The end-of-text mark as the tokenizer knows it, and in other cases, beside plain words."""
    texts = ["A <|EndOfText|> B", "a <|endoftext|> b", "x<|ENDOFTEXT|>, Word. <| Word.", "Plain WORD."]
    pieces = packing.pack(frame(spark, texts).coalesce(1), tokenizer_file()).collect()
    check_packing(pieces, texts, packing.Limits())


def test_short_texts_leave_no_padding(spark):
    """Far more examples than a sequence may have segments, in several pools."""
    texts = ["one short text of very many"] * 3000
    limits = packing.Limits(pool_examples=1100)
    pieces = packing.pack(frame(spark, texts).coalesce(1), tokenizer_file(), limits).collect()
    check_packing(pieces, texts, limits)
    used = defaultdict(int)
    for p in pieces:
        used[p.sequence_id] += p.length
    padded = sum(4096 - n for n in used.values() if n & (n - 1))
    assert padded < 0.02 * sum(used.values())


def test_packing_keeps_all_limits(spark):
    """Instruction examples: the prompt bears no loss."""
    draw = random.Random(2)
    prompts = ["ask " * draw.randint(1, 60) for _ in range(80)]
    texts = [p + "answer " * draw.randint(1, 60) for p in prompts]
    docs = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(zip(texts, prompts))], "doc_id long, text string, prompt string")
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=100, pool_tokens=2000, least_piece=4)
    check_packing(packing.pack(docs.coalesce(1), tokenizer_file(), limits, prompt="prompt").collect(), texts, limits)


def test_mixing_meets_its_targets(spark):
    draw = random.Random(3)
    words = {"good": ["calm", "clear", "fine"], "toxic": ["vile", "nasty", "foul"]}
    kinds = [draw.choice(["good", "good", "toxic"]) for _ in range(400)]
    docs = frame(spark, [" ".join(draw.choices(["the", "of", "and", *words[k]], k=40)) for k in kinds] + [None, ""])
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds[:200])] + [(5, kinds[5]), (None, "good")], "doc_id long, domain string")
    rows = mixing.mixing_rates(docs, labels, {"good": 0.8, "toxic": 0.2}).collect()
    assert len(rows) == 402 and all(0 <= r["rate"] <= 1 for r in rows)
    held_out = [r for r in rows if 200 <= r["doc_id"] < 400]
    assert sum((r["p_good"] > 0.5) == (kinds[r["doc_id"]] == "good") for r in held_out) >= 190
    total = {k: sum(r["rate"] * r["tokens"] * r[f"p_{k}"] for r in rows) for k in words}
    assert total["toxic"] / sum(total.values()) == pytest.approx(0.2, abs=0.02)
    assert mixing.mixed_corpus(docs, labels, {"good": 0.8, "toxic": 0.2}).columns == docs.columns


def test_a_missed_target_is_reported(spark, caplog):
    """The corpus has 100 tokens of each domain; no document may be taken twice."""
    scored = spark.createDataFrame([(100.0, [1.0, 0.0]), (100.0, [0.0, 1.0])], "tokens double, p array<double>")
    _, reached = mixing.fit_rates(scored, [0.5, 0.5], 100)
    assert reached == pytest.approx([50, 50], abs=1) and not caplog.records
    _, reached = mixing.fit_rates(scored, [0.5, 0.5], 1000)
    assert reached == [100, 100] and "miss their targets" in caplog.text


def test_no_rows(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, domain string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert packing.pack(none, tokenizer_file()).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert warc.archive_pages(pages).count() == 0
    assert mixing.mixing_rates(none, labels, {"good": 1.0}).count() == 0
    assert os.path.basename(tokenizer_file()) == "word_bpe_49k.json"


def test_long_texts_are_tokenized_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(500), "text": ["long text " * 2_000] * 499 + ["longer text " * 200_000]})
    parts = list(tokens.parts([batch]))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert max(part.nbytes for part in parts if len(part) > 1) < 2_000_000


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    """A tokenizer that may remember four words forgets only those that the latest texts lack."""
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    tokenizer = tokens.WordTokenizer(tokenizer_file())
    for text in ("the first words", "the second words", "the third, and more words than may be kept", "the words"):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == ids(text)
        assert {"the", "words"} <= set(tokenizer._known)
    monkeypatch.setattr(tokenizer, "_bytes", lambda pieces: {} if not pieces else pytest.fail(f"{pieces} were forgotten"))
    tokenizer.encode(pa.array(["the words"]))


def test_plain_words_go_straight_to_the_model(monkeypatch):
    """Whole texts are read anew only for words with other characters."""
    slow, encoded = Tokenizer.from_file(tokenizer_file()), []

    class Watched:
        normalizer, pre_tokenizer, model = slow.normalizer, slow.pre_tokenizer, slow.model

        def encode_batch_fast(self, pieces, **options):
            encoded.extend(pieces)
            return slow.encode_batch_fast(pieces, **options)
    monkeypatch.setattr(tokens, "Tokenizer", type("Files", (), {"from_file": staticmethod(lambda path: Watched())}))
    text = "plain words, an unheardofwordoflength. it's \u00fcber 12 x"
    assert tokens.WordTokenizer("any").encode(pa.array([text]))[0].tolist() == ids(text)
    assert not {"plain", "words", "unheardofwordoflength"} & set(encoded)
