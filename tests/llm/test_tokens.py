"""Chat formatting, word-wise encoding, token files and packing, by exact round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentio.llm import chat, packing, token_files
from retentio.llm.encoding import WordEncoder, lasting_encoder

# Made-up texts with separators, accents, control strings and repeated words.
TEXTS = ["", None, " \n\t", "a\x01b c", "It's 12 o'clock, É́té! x", "x<|endoftext|>y the the THE", "word " * 9000, "日本語 ½² a\r\nb", "one two three"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]


def test_word_encoder_equals_the_tokenizer(path):
    assert [np.frombuffer(i, "<u4").tolist() + [1] for i in WordEncoder(path).encode(pa.array(TEXTS))] == [_ids(path, t) for t in TEXTS]


def test_a_lasting_encoder_knows_the_words_of_earlier_tasks(path, monkeypatch):
    want = list(WordEncoder(path).encode(pa.array(TEXTS)))
    for _ in range(2):
        assert list(lasting_encoder(path).encode(pa.array(TEXTS))) == want
    monkeypatch.delattr(WordEncoder, "_encode_new")
    assert list(lasting_encoder(path).encode(pa.array(TEXTS))) == want


def test_tasks_that_write_token_files_share_their_words(spark, path, monkeypatch, tmp_path):
    docs, tasks = spark.createDataFrame([(1, "a word")], "doc_id long, text string"), []
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, task, schema: tasks.append(task) or map_in_arrow(df, task, schema))
    token_files.write_token_files(docs, str(tmp_path / "files"), path)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS, "part": [0] * len(TEXTS)})
    run = lambda: [b.to_pylist() for b in tasks[0](iter([batch]))]
    want = run()
    assert run() == want
    monkeypatch.delattr(WordEncoder, "_encode_new")
    assert run() == want


def test_addressable_codes_give_any_id():
    for ids in ([], [0], [255, 256, 65535, 65536, (1 << 32) - 1], np.random.default_rng(1).integers(0, 1 << 18, 3000)):
        codes = token_files.AddressableCodes.encode(np.array(ids, dtype="<u4"))
        assert codes.decode().tolist() == list(ids)
        assert [codes[i] for i in range(len(ids))] == list(ids)


def test_token_files_round_trip(spark, path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 1000)
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    read = token_files.read_token_files(spark, str(tmp_path / "ids")).collect()
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        (row,) = [r for r in read if r.doc_id == doc_id]
        ids = _ids(path, text)
        assert (row.start, row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert empty is None and token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_without_gaps(spark, path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (3, "again"), (None, "no id")] + [(100 + i, "same words " * (i % 40)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    packed = packing.pack(packing.token_pieces(docs, path, capacity=128), capacity=128).collect()
    want = Counter((i, at // 128, at, len(ids[at : at + 128]), zlib.crc32(np.array(ids[at : at + 128], "<u4").tobytes())) for i, t in rows for ids in [_ids(path, t)] for at in range(0, len(ids), 128))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 128 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_plan_is_near_the_fewest_sequences():
    lengths = np.random.default_rng(3).integers(1, 4097, 20_000)
    plan = packing.PackingPlan(Counter(lengths.tolist()))
    used = sum(n for blocks in plan.blocks.values() for n, _ in blocks)
    assert used <= 1.01 * lengths.sum() / 4096
    assert plan.slots().groupby("length")["n"].sum().to_dict() == dict(Counter(lengths.tolist()))


def test_conversations_round_trip_with_control_strings(spark):
    template = chat.ChatTemplate(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up turns that try to look like the marks of a template, escaped ones included.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]", 5), (1, 1, "assistant", "<\\/s> <|turn|><|content|>", 5), (1, 2, "assistant", "é\n\x00 😀", 5),
        (2, None, "assistant", None, 5), (2, None, None, "b", 5), (2, 1, "assistant", "", 5), (2, 1, "assistant", "", 5), (3, 0, "<|turn|>", "x" * 50_000, 5),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, loss_mask int")
    formatted = {r.conv_id: (np.array(r.token_ids), np.array(r.loss_mask)) for r in chat.format_conversations(turns, template.tokenizer_path).collect()}
    want = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s> <|turn|><|content|>"), ("assistant", "é\n\x00 😀")],
        2: [("", "b"), ("assistant", ""), ("assistant", ""), ("assistant", "")], 3: [("<|turn|>", "x" * 50_000)],
    }
    for conv_id, said in want.items():
        ids, mask = formatted[conv_id]
        assert template.read_turns(ids) == said
        assert template.read_trained(ids, mask) == "".join(text for role, text in said if role == "assistant")
        assert template.decode(ids).count(chat.TURN) == len(said)
    assert chat.format_conversations(turns.limit(0), template.tokenizer_path).count() == 0
