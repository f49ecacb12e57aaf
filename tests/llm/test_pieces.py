import os

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from marquee.llm.pieces import CharacterMap, PieceEncoder, _fields, encode_pieces

TEXTS = ["", " ", "Hello  world", " lead and trail ", "naïve ﬁne Ⅷ ㍿ ｶﾞ", "日本語\n\ttabs", "🙂 x\u0000y", "a" * 3000, "<s> </s>", "▁x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_spans_and_round_trip(path):
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    plain = SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        ids, begins, ends = encoder.encode(text)
        assert ids.tolist() == plain.encode(text, add_bos=True, add_eos=True)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(begins, ends)) == data
        for i, a, b in zip(ids.tolist(), begins, ends):
            if not plain.is_byte(i) and not plain.is_control(i) and a < b:
                assert plain.id_to_piece(i).replace("▁", " ").encode().strip() == data[a:b].replace("▁".encode(), b" ").strip()


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalises_like_the_library(path, rule, squeeze):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    spec = dict(_fields(dict(_fields(library.serialized_model_proto())).get(3)))
    encoder.map, encoder.squeeze = CharacterMap(spec[2]), squeeze
    for text in TEXTS:
        normalised, origins = encoder.normalise(text)
        assert normalised.decode() == library.normalize(text), text[:40]
        assert len(origins) == len(normalised) + 1 and (origins[1:] >= origins[:-1]).all()


def test_tables(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "one two", 0), (2, "one two", 0)], "doc_id long, text string, ids int")
    rows = encode_pieces(docs, outputs=("n_tokens", "ids", "begins", "ends", "decoded", "covered_bytes")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.decoded, r.covered_bytes) for r in rows) == [
        (1, 2, "", 0), (2, 4, "one two", 7), (2, 4, "one two", 7)]
    assert encode_pieces(docs.limit(0)).count() == 0
