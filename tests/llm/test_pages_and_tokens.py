"""Web archives, main text, sequence packing and piece coding on small tables."""

import hashlib
import os
import random
import time
import zlib

import pytest

from liftlog.llm.main_text import main_text
from liftlog.llm.pack_sequences import TOKENIZER, best_fit, pack_documents
from liftlog.llm.piece_coding import VOCABULARY, PieceCoder, encode_documents
from liftlog.llm.web_archive import archived_pages

DOCS = "doc_id long, text string, offset string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    vocabulary = ["the", "Straße,", "\U0001f600", "Σς", "can't", "1234", "...", "  ", "\n", "averyveryverylongword"]
    special = "Ends<|endoftext|> here, not<|ENDOFTEXT|>."
    texts = [None, "", " ", "a", special, *(" ".join(rng.choices(vocabulary, k=n)) for n in (3, 50, 4000))]
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(3, "a", "x")], DOCS)


def test_archives_round_trip(spark, scratch):
    odd = "<p>WARC/1.1\r\nContent-Length: 3\r\n\r\nx\r\n\r\n</p>"
    pages = [(1, "http://a/ b", odd * 40), (2, None, None), (3, "u", ""), (4, "u", odd * 40), (5, "u", odd), (6, "u", odd)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, scratch).collect()}
    for page_id, _, text in pages:
        data = (text or "").encode()
        kind = ("revisit", 4) if page_id == 1 else ("response", None)
        assert found[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_main_text_keeps_the_article_alone():
    prose = "This is the story of a town that was built on the river, and it is told by one of them. " * 2
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>
    <header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
    <article><header><h1>A&nbsp;title &amp; more</h1></header><p>{prose}<p>Yes.<br>No.<script>var a="</p>";</script>
    <div class="comments"><p>{prose}</p></div></article>
    <aside>{prose}</aside><form>{prose}</form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"A title & more\n\n{prose.strip()}\n\nYes. No."
    assert main_text("") == main_text("<p></p>") == main_text("<nav><ul><li>Home") == ""


PROSE = "This is the story of a town that was built on the river, and it is told by one of them. " * 2


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="page has-sidebar"><p>{PROSE}</div>',
        f'<div class="with-menu sidebar"><nav>Home</nav><article><p>{PROSE}</article></div>',
        f'<div class="sidebar"><article class="comment">No</article></div><main><p>{PROSE}</main>',
        f'<div class="elementor-widget"><p>{PROSE}</div>',
        f"<html><head><title>No</title><meta name=a><body><p>{PROSE}",
        f'<div><p class="notice">We use cookies<p>{PROSE}</div>',
        f'<div><p class="notice">We use cookies</div>{PROSE}',
        f'<ul><li class="promo">Buy<li>{PROSE}</ul>',
        f'<article><p><a href="/more">{PROSE}</a></p></article>',
        f'<svg viewBox="0 0 1 1"/><p>{PROSE}<div class="comments"><p>{PROSE}</div>',
    ],
)
def test_main_text_keeps_whole_articles(page):
    assert main_text(page) == PROSE.strip()


@pytest.mark.parametrize("tag", ['<a href="x ', "<p class='x", "<a b", "<!", "<title", "<p '\"", '<p class="notice">x'])
def test_broken_pages_take_linear_time(tag):
    start = time.process_time()
    main_text(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 10


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, tokens=64).collect()
    for doc in docs.dropDuplicates(["doc_id"]).collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc.doc_id})
        assert own == [
            (k, at, len(ids[at : at + 64]), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at : at + 64])))
            for k, at in enumerate(range(0, len(ids), 64))
        ]
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64


def test_best_fit_closes_the_fullest():
    assert best_fit([6, 5, 4, 5, 10, 1], tokens=10, most_open=2) == ([0, 1, 0, 1, 2, 3], [0, 0, 6, 5, 0, 0])
    assert best_fit([6, 7, 8, 4, 3], tokens=10, most_open=2)[0] == [0, 1, 2, 0, 3]


def test_chunks_spell_the_text_with_the_pieces_of_the_whole(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    scores = []
    for size in (23, 10**6):
        rows = sorted(encode_documents(docs, path, size).where("doc_id != 3").collect(), key=lambda r: (r.doc_id, r.chunk))
        for doc_id, text in texts.items():
            if doc_id != 3:
                assert "".join(r.text for r in rows if r.doc_id == doc_id) == text
                assert [i for r in rows if r.doc_id == doc_id for i in r.ids] == model.encode(text)
        scores.append([sum(model.get_score(i) for r in rows if r.doc_id == k for i in r.ids) for k in texts])
    assert scores[0] == scores[1]


def test_pieces_are_those_of_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model, coder, rng = SentencePieceProcessor(model_file=path), PieceCoder(path), random.Random(2)
    texts = ["The quick brown fox jumps over the lazy dog and then rests.", "a" * 5000, "-=" * 999, "好的，" * 50]
    texts += ["".join(rng.choices("abcdehinorst  \n.é好\U0001f600", k=400)) for _ in range(50)]
    for text in texts:
        spelled = "▁" + text.replace(" ", "▁")
        assert coder.encode(spelled) == model.encode(text)
        assert [i for part in coder.chunks(spelled, 7) for i in coder.encode(part)] == model.encode(text)
