"""Benchmark passages, languages, quality, toxicity, tokens, archives and dialogues, on rows made up for the tests."""
from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caratflow.llm import chat, decontaminate, language_id, pieces, quality, toxicity, warc

WORDS = {"en": "the of and that with was are this from hand".split(), "de": "der die und nicht ist eine mit sich auch werden".split(),
         "ru": "это как его она они был если только меня было".split()}


def sentence(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n))


def documents(spark, rows):
    """Documents with extra columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, score int, row string")


@pytest.mark.parametrize("block_bytes", [500_000, 1])
def test_benchmark_passages(spark, block_bytes):
    long_item = " ".join(f"w{i}" for i in range(12))
    items = spark.createDataFrame([(1, long_item), (2, "Short, one!"), (3, "..."), (4, None), (10, long_item)],
                                  "item_id long, text string")
    docs = [(1, "Intro. W0 w1 W2 w3 w4 w5 w6 w7 w8 w9; end"), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8 x"), (3, "a short  ONE é"),
            (4, None), (5, ""), (6, "shorts one"), (7, f"{long_item} short one")]
    found = decontaminate.find_benchmark(documents(spark, docs), items, block_bytes=block_bytes)
    got = {r.row.doc_id: r for r in found.collect()}
    assert {i: (r.n_words, sorted(r.hit_words), sorted(r["items"])) for i, r in got.items()} == {
        1: (12, [*range(1, 11)], ["1", "10"]), 2: (10, [], []), 3: (4, [1, 2], ["2"]), 4: (0, [], []), 5: (0, [], []),
        6: (2, [], []), 7: (14, [*range(14)], ["1", "10", "2"])}
    start, end = got[3].spans[0]
    assert docs[2][1][start:end] == "short  ONE"


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    known = spark.createDataFrame([(sentence(rng, lang), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("the", None)],
                                  "text string, lang string")
    rows = [(i, sentence(rng, lang)) for i, lang in enumerate([*WORDS] * 5)] + [(90, None), (91, "12 !"), (92, "")]
    told = language_id.identify_languages(documents(spark, rows), language_id.learn_languages(known)).collect()
    assert {r.row.doc_id: r.lang_pred for r in told} == {i: lang for i, lang in enumerate([*WORDS] * 5)} | dict.fromkeys((90, 91, 92), "und")
    assert all(0 <= r.score <= 1 for r in told)
    nothing = language_id.learn_languages(known.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, rows), nothing).collect()} == {"und"}


@pytest.mark.parametrize("block", [4096, 7])
def test_vectors_of_texts_are_sums_of_their_triples(monkeypatch, block):
    """Also with more distinct triples than are bound at once, and with null, empty and letterless texts."""
    monkeypatch.setattr(language_id, "_BLOCK", block)
    rng = random.Random(8)
    texts = [sentence(rng, "en"), None, sentence(rng, "ru") * 3, "", "12 !", "a", "Über  Öl, 漢字"]
    triples = [language_id._triples(t) for t in texts]
    groups = np.repeat(np.arange(len(texts)), [len(t) for t in triples])
    got = language_id._bundle(groups, np.concatenate(triples), len(texts))
    letter = lambda code, turns: np.roll(language_id._letter(code), turns).astype(int)
    for text, vector in zip(texts, got, strict=True):
        letters = f" {' '.join(re.findall(r'[^\W\d_]+', (text or '').lower()))} "
        plain = [letter(ord(a), 2) * letter(ord(b), 1) * letter(ord(c), 0)
                 for a, b, c in zip(letters, letters[1:], letters[2:]) if letters.strip()]
        assert np.array_equal(vector, np.sum(plain, axis=0) if plain else np.zeros(language_id.DIMENSIONS))
    assert not language_id._bundle(groups[:0], np.concatenate(triples)[:0], 2).any()


def test_grades_of_unseen_texts(spark):
    """Better grades have more of one word and fewer of another."""
    rng = random.Random(6)
    text = lambda grade: " ".join(rng.choices(["good", "bad", *WORDS["en"]], weights=[grade, 3 - grade, *[0.5] * 10], k=60))
    rows = [(i, text(i % 4)) for i in range(400)]
    ratings = spark.createDataFrame([(i, i % 4) for i in range(300)] + [(301, None)], "doc_id long, grade int")
    docs = documents(spark, [*rows, (990, None), (991, "")])
    model = quality.learn_grades(docs, ratings)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    got = {r.row.doc_id: r for r in quality.grade_documents(docs, model, at_least=2).collect()}
    off = [abs(got[i].expected_grade - i % 4) for i in range(300, 400)]
    assert sum(off) / len(off) < 0.5
    assert sum((got[i].tail_probability >= 0.5) == (i % 4 >= 2) for i in range(300, 400)) >= 90
    assert got[990].expected_grade == got[991].tail_probability == 0
    assert quality.grade_documents(docs, quality.learn_grades(docs, ratings.limit(0))).filter("tail_probability > 0.5").count() == 400


def test_toxicity_chain_uses_earlier_categories(spark):
    rng = random.Random(7)
    rude = lambda i: i % 3 == 0
    threat = lambda i: i % 6 == 0
    text = lambda i: sentence(rng, "en") + " oaf" * rude(i) + " beware" * threat(i) + " " + sentence(rng, "de", 5)
    docs = documents(spark, [(i, text(i)) for i in range(400)] + [(990, None)])
    labels = spark.createDataFrame([(i, int(rude(i)), int(threat(i))) for i in range(300)], "doc_id long, rude int, threat int")
    chain = toxicity.learn_chain(docs, labels, ["rude", "threat"])
    assert chain[0].earlier.shape == (0,) and chain[1].earlier[0] > 0
    got = {r.row.doc_id: r.probabilities for r in toxicity.rate_toxicity(docs, chain).collect()}
    assert all((got[i][0] >= 0.5, got[i][1] >= 0.5) == (rude(i), threat(i)) for i in range(300, 400))
    assert got[990] == [0, 0]


ODD_TEXTS = [None, "", " ", "  two  blanks ", "line\nbreak\ttab", "naïve café 東京 🙂", "▁mark", "a" * 300, "The quick brown fox, 1234!"]


def test_tokens_give_back_the_text(spark):
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark, list(enumerate(ODD_TEXTS)))
    back = pieces.decode_tokens(pieces.encode_texts(docs, model), model)
    assert {r.row.row.doc_id: r.text for r in back.collect()} == dict(enumerate(ODD_TEXTS))


def test_tokens_equal_those_of_the_library(tmp_path):
    """The same pieces as a unigram model with made-up scores, encoded by the sentencepiece library."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    rng = random.Random(8)
    for piece in proto.pieces:
        piece.score = -rng.uniform(5, 15)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    encoder = pieces._Encoder(pieces.load_model(str(path)))
    # one letter many times has several equally good encodings, and the library takes a quoted blank mark for a blank
    for text in [t for t in ODD_TEXTS if t and "▁" not in t and "aaa" not in t] + [sentence(rng, lang) for lang in WORDS]:
        ids = [int.from_bytes(encoder.encode(text)[i:i + 4], "little") for i in range(0, len(encoder.encode(text)), 4)]
        assert ids == library.encode(text)


def test_archives_give_back_all_payloads(spark, tmp_path):
    rng = random.Random(9)
    quoted = b"before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nafter"
    payloads = [None, b"", b"x", quoted, rng.randbytes(5000), b"\r\n\r\n" * 50, "é".encode() * 999, quoted * 90]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", p) for i, p in enumerate(payloads)] + [(None, None, b"no key")],
                                  "key long, uri string, payload binary").repartition(2)
    warc.write_archives(pages, f"{tmp_path}/a", segment_bytes=700, chunk_bytes=64)
    got = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert all(r.complete and r.record_type == "response" for r in got)
    assert {r.key: bytes(r.payload) for r in got} == {str(i): p or b"" for i, p in enumerate(payloads)} | {None: b"no key"}


def test_no_record_is_lost_where_the_reader_refills(spark, tmp_path):
    pages = spark.range(20_000).select(F.col("id").alias("key"), F.lit("http://a").alias("uri"),
                                       F.expr("repeat('x', cast(id % 97 as int))").cast("binary").alias("payload")).coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").filter("complete").select("key").distinct().count() == 20_000


def test_missing_segment_is_told(spark, tmp_path):
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <{}>\r\nContent-Length: 3\r\nWARC-Segment-Number: {}\r\n"
    first = head.format("response", "a", 1) + "\r\nabc"
    third = head.format("continuation", "b", 3) + "WARC-Segment-Origin-ID: <a>\r\nWARC-Segment-Total-Length: 9\r\n\r\nghi"
    (tmp_path / "x.warc").write_bytes("\r\n\r\n".join([third, first, first, ""]).encode())
    [record] = warc.read_archives(spark, str(tmp_path)).collect()
    assert (bytes(record.payload), record.complete, record.record_type) == (b"abcghi", False, "response")


def test_revisits(spark):
    rows = [(3, 100, "a"), (1, 100, "a"), (1, 100, "a"), (2, 99, "b"), (4, 99, "b"), (None, 100, "a")]
    got = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, payload_bytes long, payload_digest string"))
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got.collect()), key=str) == sorted(
        [(3, "revisit", 1), (1, "response", None), (1, "response", None), (2, "response", None), (4, "response", None),
         (None, "revisit", 1)], key=str)


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hey <|im_end|>"), (1, 3, "ann", None),
             (1, 3, "ann", None), (2, 0, None, "alone"), (None, 0, "ann", "nowhere"), (1, 7, "cy", "Late")]
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=4)
    views = {(r.conv_id, r.speaker, r.part): r for r in got.collect()}
    assert set(views) == {(1, s, p) for s in ("ann", "bob", "cy") for p in (0, 1)} | {(2, "unknown", 0)}
    ann = views[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob\nHey < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi<|im_end|>\n", "<|im_end|>\n"]
    assert views[1, "ann", 1].learn == []
    assert views[1, "cy", 1].text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nLate<|im_end|>\n"


def test_times_as_turn_numbers_keep_a_dialogue_whole(spark):
    turns = [(1, 1_590_000_000, "ann", "Hi"), (1, 1_590_009_000, "bob", "Hey")]  # made up for the test
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.speaker, r.part, r.n_turns) for r in got.collect()) == [("ann", 0, 2), ("bob", 0, 2)]
