"""Token files against the tokenizer itself, and tokenizer alignment against pairs found one by one."""

import collections
import functools
import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from storeflow.llm import alignment, queries, token_files
from storeflow.llm.tokenizer import read_ranks


@functools.cache
def word_tokenizer():
    return tokenizers.Tokenizer.from_file(queries.ranks_path(queries.WORD_TOKENIZER))


def word_ids(text):
    return [*word_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("count", [0, 1, 127, 128, token_files.SECTION, 3 * token_files.SECTION + 5])
def test_ids_survive_coding(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 40_000).astype("H")
    different, counts = np.unique(ids, return_counts=True)
    table = token_files.Shares(different.astype(np.int64), token_files.shares_of(counts))
    word, sections, state = token_files.encode(ids, table)
    assert (token_files.decode(word, sections, state, table, count) == ids).all()
    if count > token_files.SECTION:
        assert (token_files.decode(word, sections, state, table, count, slice(2, None)) == ids[2 * token_files.SECTION:]).all()
        share = counts / count
        assert 4 * len(word) < 1.01 * -(share * np.log2(share)).sum() * count / 8 + 4 * token_files.LANES * len(sections)


def test_shares_fill_the_range():
    for counts in ([1], [5, 1, 1], [10**12, 1], list(range(1, 50_000))):
        shares = token_files.shares_of(np.array(counts))
        assert shares.sum() == 1 << token_files.PRECISION and shares.min() > 0


def test_checksums_of_joined_bytes():
    random = np.random.default_rng(1)
    for _ in range(30):
        a, b = random.bytes(random.integers(0, 50)), random.bytes(random.integers(0, 5000))
        assert token_files.joined_crc32(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)


def read_back(spark, docs, folder):
    token_files.write(docs, queries.ranks_path(queries.WORD_TOKENIZER), folder, 2)
    return token_files.read(spark, folder)


@pytest.mark.parametrize("name", ["odd", "made up"])
def test_files_hold_all_ids_in_order(spark, documents, odd_rows, scratch, monkeypatch, name):
    # Made up for the test: special tokens as text, rare white space and letters whose case depends on their neighbours.
    hard = ["<|endoftext|> a<|startoftext|>b", "a\x1cb\x85c d  e\r\n\tf", "ΟΔΟΣ ΣΑΣ. ΑΣ́ é ́x", "İstanbul ﬁn don't 12345"]
    docs = documents["odd"] if name == "odd" else odd_rows.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(hard)], "doc_id bigint, text string"))
    monkeypatch.setattr(token_files, "BLOCK", 1000)
    pieces = read_back(spark, docs, scratch + "/files").cache()
    ids = np.frombuffer(b"".join(p.ids for p in pieces.orderBy("start", "offset").collect()), "<u4")
    expected = sorted(((r.doc_id, r.text, word_ids(r.text)) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    assert ids.tolist() == [i for _, _, found in expected for i in found]
    start, sums = 0, []
    for doc, _, found in expected:
        sums.append((doc, start, len(found), zlib.crc32(np.array(found, "<u4").tobytes())))
        start += len(found)
    assert sorted(map(tuple, token_files.checksums(pieces).collect()), key=lambda r: r[1]) == sums


def test_token_files_of_no_documents(spark, no_rows, scratch):
    assert read_back(spark, no_rows, scratch + "/files").count() == 0


def test_a_damaged_block_is_refused(spark, odd_rows, scratch):
    read_back(spark, odd_rows, scratch + "/files")
    path = next(p for p in glob.glob(scratch + "/files/blocks/*.parquet") if pq.read_table(p).num_rows)
    blocks = pq.read_table(path)
    words = bytearray(blocks["words"][0].as_py())
    words[3] ^= 1
    os.makedirs(scratch + "/damaged/blocks")
    changed = [bytes(words), *blocks["words"].to_pylist()[1:]]
    pq.write_table(blocks.set_column(blocks.schema.get_field_index("words"), blocks.schema.field("words"), [changed]), scratch + "/damaged/blocks/1.parquet")
    spark.read.parquet(scratch + "/files/shares").write.parquet(scratch + "/damaged/shares")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read(spark, scratch + "/damaged").count()


def align_one_by_one(texts, pieces=queries.PIECES):
    """Counts and groups of every text, by comparing the byte ranges of all its tokens."""
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.ranks_path(pieces))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def ranges(tokens):
        ends = np.cumsum([0, *map(len, tokens)]).tolist()
        return list(zip(ends, ends[1:]))

    found, counts = [], collections.Counter()
    for text in texts:
        if not text:
            found.append(([], [], [], ""))
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ranges_a, ranges_b = ranges(bytes_a), ranges(bytes_b)
        links = [(x, y) for x, (i, j) in zip(a, ranges_a) for y, (k, l) in zip(b, ranges_b) if i < l and k < j]
        cuts = sorted({j for _, j in ranges_a} & {j for _, j in ranges_b})
        groups = [[",".join(str(x) for x, (_, j) in zip(ids, spans) if low < j <= high) for ids, spans in ((a, ranges_a), (b, ranges_b))]
                  for low, high in zip([0, *cuts], cuts)]
        found.append((a, b, links, ";".join("|".join(g) for g in groups)))
        counts.update(links)
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), groups)
            for a, b, links, groups in found]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 40, 0])
def test_alignment_matches_all_pairs(spark, documents, frequent):
    # Made up for the test: texts that a tokenizer changes, and special tokens as plain text.
    hard = ["a▁b", "<s> hi</s> <|endoftext|>", "\x00\x01 ok", "🙂🙃 naïve", "  two  spaces ", "tab\tand\nline", "ﬁ ½ ㎏", "", None]
    texts = [r.text for r in documents["odd"].collect() if r.text is None or len(r.text) < 400] + hard
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, a int, row int").repartition(3)
    rows = alignment.align(docs, queries.ranks_path(queries.RANKS), queries.ranks_path(queries.PIECES), frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == align_one_by_one(texts)


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 40])
def test_alignment_with_any_white_space(spark, monkeypatch, frequent):
    # Made up for the test: random rows of words, marks and white space of all kinds.
    parts = [" ", " ", " ", "\n", "\t", "\u3000", "\xa0", "\x1c", "\x85", "a", "the", "'s", "12", ".", "é", "\u0301", "語"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(parts, random.integers(0, 25))) for _ in range(600)] + ["a ▁b", "the the"]
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(alignment, "RETURNED", 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = alignment.align(docs, queries.ranks_path(queries.RANKS), queries.ranks_path(queries.PIECES), frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == align_one_by_one(texts)


def test_alignment_with_tokens_of_several_words(spark, scratch):
    texts = ["the cat saw the dog", "the dog saw the cat", "the  cat", "a bird"] * 20
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(texts), model_prefix=scratch + "/pieces", model_type="bpe", vocab_size=300, byte_fallback=True, split_by_whitespace=False,
        normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2)
    pieces = scratch + "/pieces.model"
    found = sentencepiece.SentencePieceProcessor(model_file=pieces).encode(texts[0], out_type=str)
    assert any("▁" in piece.lstrip("▁") for piece in found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = alignment.align(docs, queries.ranks_path(queries.RANKS), pieces).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == align_one_by_one(texts, pieces)


def test_aligned_texts_share_their_words(spark):
    docs = spark.createDataFrame(list(enumerate(["the cat saw the dog", "the dog saw"] * 500)), "doc_id bigint, text string").coalesce(1)
    ranks, model = (read_ranks(queries.ranks_path(name)) for name in (queries.RANKS, queries.PIECES))
    block, = alignment.tokenize(docs, ranks, model).collect()
    words, tokens = (np.frombuffer(column, np.uint32) for column in (block.words, block.count_a))
    assert len(block.doc_id) == 1000 and words.tolist() == [0, 1, 2, 0, 3, 0, 3, 2] * 500
    assert len(tokens) == 4 and tokens.sum() == len(block.a) // 2


def test_alignment_of_odd_rows(odd_rows, no_rows):
    paths = queries.ranks_path(queries.RANKS), queries.ranks_path(queries.PIECES)
    assert alignment.align(odd_rows, *paths).count() == odd_rows.count()
    assert alignment.align(no_rows, *paths).count() == 0


def test_words_in_capitals_or_with_marks_are_encoded_once():
    with open(queries.ranks_path(queries.WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), "H")
    # Made up for the test: capitals, marks, a combining mark and the text of a special token.
    texts = ["Word WORD word!! Word!!", "J\u030c J E\u0301", "<|ENDOFTEXT|> A", "It'S 12 a&&&"]
    found = encoder([encoder.text(text.encode()) for text in texts])
    assert [np.frombuffer(ids, "H").tolist() for ids in found] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert "word" in encoder.known and not {"Word", "WORD", "Word!!"} & set(encoder.known)
