"""Page text, repeated strings and packing: compared with slow versions and exact round trips."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD_TEXTS, documents, prose
from tidemart.llm import packing, page_text, repeats
from tidemart.session import checkpoint_root

PAGES = {
    "<html><head><title>x</title><style>p{}</style><script>var t='</p>'</script></head><body><nav><a>Home</a></nav>"
    "<div class=ad>Buy</div><article><h1>A &amp; B</h1><p><b>One  two\n three.<br><p>Four &lt;5&gt;</p>"
    "<aside>Side</aside><div class='comments'><p>First!</p></div></article><footer>&copy; x</footer></body></html>":
        "A & B\nOne two three.\nFour <5>",
    "<main><form><p>mail</p></form><ul><li>a<li>b</ul><p>c<!-- <p>no</p> -->d</main> tail": "a\nb\ncd",
    "<body><div id='cookie-notice'>We use</div><p>Plain text": "Plain text",
    "<article><p>a</p><div hidden>h</div><section role=search>s</section><p title='>'>z</article>": "a\nz",
    "just words": "just words", "": "", None: "", "<article></article>": "", "<p>a < b and c > d</p>": "a < b and c > d",
    "<article><script>never closed": "", "<div><p>&nbsp;</p>": "",
}


def test_main_text(spark):
    rows = [(i, f"http://h{i}.org/", p, "x") for i, p in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    assert {i: got[i].text for i in got} == dict(enumerate(PAGES.values()))
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_text_repeated_on_a_host_is_boilerplate(spark):
    def own(i):
        return " ".join(f"only{i}n{j}" for j in range(i))

    menu = "Welcome to the best shop of the whole wide town today"
    pages = [(i, "http://a.org/x", f"<div>{menu} {own(i)}</div><p>Page {prose(i, 12)}") for i in range(1, 6)]
    pages += [(9, "http://b.org/", f"<div>{menu}</div>"), (10, None, None), (11, None, "<p>x")]
    out = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert not any("shop" in got[i] for i in range(1, 6)) and got[9] == menu and (got[10], got[11]) == ("", "x")
    assert all(got[i] == own(i) + "\nPage " + " ".join(prose(i, 12).split()) for i in range(1, 6))


def test_articles_in_wrappers_and_copies_keep_their_text(spark):
    def words(i, n=30):
        return " ".join(f"w{i}n{j}" for j in range(n))

    notice = "Our made up notice stands on every page of this host and says nothing at all"
    pages = {
        0: f"<div class='layout has-sidebar'><nav>Menu</nav><article><p>{words(0)}</p><aside>x</aside></article></div>",
        1: f"<form><main><p>{words(1)}</p><div class=comments>c</div></main><input></form>",
        2: f"<p>{words(2)}</p>", 3: f"<p>{words(2)}</p>", 4: f"<p>{words(2)}</p>",
        5: f"<article><h2 class='section-header'>Part</h2><p>{words(5)}</p></article>",
    }
    pages |= {i: f"<article><p>{words(i)}</p><p>{notice}</p><p>{words(i // 2)}</p></article>" for i in range(6, 20)}
    rows = [(i, "http://a.org/" if i > 5 else f"http://h{i // 2}.org/", p) for i, p in pages.items()]
    out = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[i] for i in range(6)] == [words(0), words(1), words(2), words(2), words(2), "Part\n" + words(5)]
    assert all(got[i] == words(i) + "\n" + words(i // 2) for i in range(6, 20))


def test_texts_are_not_kept_on_disk(spark):
    rng = np.random.default_rng(3)
    rows = [(i, f"http://h{i % 3}.org/", f"<article><p>{rng.bytes(2000).hex()}</p></article>") for i in range(300)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    out = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {(r.page_id, r.n_chars) for r in out.collect()} == {(i, 4000) for i in range(300)}
    assert sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - before) < 100_000


@pytest.mark.parametrize("share", [0, 1])
def test_hosts_in_one_task_or_many_lose_the_same_boilerplate(spark, monkeypatch, share):
    monkeypatch.setattr(page_text, "TASK_SHARE", share)
    menu = "Our menu of made up words has more than ten of them in all"
    rows = [(i, f"http://h{i % 4}.org/", f"<div>own{i} {menu} {prose(i, 20)}</div><p>Top</p>") for i in range(40)]
    rows += [(i, "http://few.org/", f"<div>own{i} {menu}</div><p>Top</p>") for i in (40, 41)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert got == {i: " ".join(f"own{i} {prose(i, 20)}".split()) if i < 40 else f"own{i} {menu}\nTop" for i in range(42)}


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, w in enumerate(windows):
            if w in seen:
                gone[i:i + 50] = b"\x01" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group_bytes", [8 << 20, 3000])
def test_repeated_strings_go(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20 * group_bytes)
    base, other = prose(4, 500, 5000), prose(6, 300, 5000)
    texts = [*ODD_TEXTS, base, other, base[100:900] + other[50:120], "é" + base[301:350] + "!", base[301:351], base,
             "ab" * 200, "ab" * 30, "y" * 49, "y" * 50, "y" * 51, other[:600].replace("w1", "v"), prose(8, 80) + base[-50:],
             *(other[i:i + 70 + i] + prose(20 + i, 15) for i in range(0, 200, 9))]
    got = repeats.remove_repeats(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    want = plain_removal(texts)
    assert {r.doc_id: tuple(r[1:]) for r in got} == dict(enumerate(want))
    assert repeats.remove_repeats(documents(spark).limit(0)).count() == 0


def test_contexts_are_compared_by_their_whole_hash(monkeypatch):
    class Alike(repeats.Windows):
        """All contexts of an anchor start with the same half of a hash."""

        def __init__(self, *args):
            super().__init__(*args)
            self.codes &= ~np.uint64(0xFFFFFFFF)

    monkeypatch.setattr(repeats, "Windows", Alike)
    phrase = prose(31, 40, 5000)[:49]
    texts = [prose(40 + i, 30, 5000) + phrase + prose(80 + i, 30, 5000) for i in range(12)]
    texts.append(texts[0][20:150])
    parts = {i: pa.table({"key": pa.array([i]), "text": [x]}) for i, x in enumerate(texts)}
    replies = repeats._REPLY.empty_table()
    for digit in (1, 2, 3):
        asked = []
        for i, part in parts.items():
            own = replies.filter(pa.compute.equal(replies["part"], i))
            asked.append(repeats._entries(digit, 4)((pa.scalar(i),), part, *([own] if digit > 1 else [])))
        asked = pa.concat_tables(asked)
        replies = pa.concat_tables([replies, *(
            repeats._settle(digit)((b,), asked.filter(pa.compute.equal(asked["bucket"], b))) for b in asked["bucket"].unique())])
    got = [repeats._result(4, False)((pa.scalar(i),), part, replies.filter(pa.compute.equal(replies["part"], i))).to_pylist()[0]
           for i, part in parts.items()]
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got] == plain_removal(texts)


def test_patterns_hold_every_item():
    r = np.random.default_rng(5)
    for n, demand in ((16, r.integers(0, 50, 16)), (64, r.integers(0, 9000, 64)), (8, np.zeros(8, int)), (8, np.eye(8, dtype=int)[4])):
        patterns = packing.cut_patterns(demand.astype(float))
        sizes = np.arange(1, n + 1)
        assert all(p @ sizes <= n and c > 0 for c, p in patterns)
        assert (sum((c * p for c, p in patterns), np.zeros(n, int)) == demand).all()
        assert sum(c for c, _ in patterns) <= 1.02 * max((demand @ sizes) / n, demand[n // 2:].sum()) + n / 4


def test_remembered_words_have_the_tokenizers_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    words = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["\u0130. a\u0130.", "\u0391\u03a3. \u039f\u03a3\u02b0,", "H\u0331. \u00c9cole. E\u0301cole, \u01c5.",
             "<|endoftext|>. <|ENDOFTEXT|> a<|endoftext|>, x", "don't. DON'T! dogs'. '' .' a'.s $5.", "\u2167. \u00bd, \u00b2!",
             "\t a b.  c\u00a0d. ", "\u212a. \u212b, \ufb01, \u1e9e.", "", *(prose(i, 80) for i in range(20))]
    for text in texts * 2:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == np.array(ids, "<u4").tobytes()


def test_packed_sequences_restore_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "<|endoftext|> x", "it's 12 345\tÁ ë", *(prose(i, 30 + 37 * i) for i in range(60)), prose(2, 60)]
    got = packing.pack_documents(documents(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for doc, rows in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 2048
    assert packing.pack_documents(documents(spark).limit(0), path).count() == 0
