"""SentencePiece encoding against the library, with rules for characters and without."""

import random

import pytest
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickpulse.llm import sentence_pieces as P
from tests.llm import brute_force as B

SIGNS = ["a", "The", " ", "  ", "\n", "\t", "1", "é", "é", "中", "①", "㌔", "ﬁ", "　", "▁", "\r", "\0", "<s>", "\U0001f9ff", "ing", "가", "가", "!", " \n"]


def _model(rules: bool, fewer_spaces: bool) -> bytes:
    with open(P.model_file(), "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = fewer_spaces
    if rules:
        compiled = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(compiled).normalizer_spec.precompiled_charsmap
    return model.SerializeToString()


@pytest.mark.parametrize("rules", [False, True])
@pytest.mark.parametrize("fewer_spaces", [False, True])
def test_ids_and_places_equal_the_library(rules, fewer_spaces, monkeypatch):
    monkeypatch.setattr(P, "_PART_CHARS", 5)
    encoder, choose = P.PieceEncoder(_model(rules, fewer_spaces)), random.Random(1)
    for text in ("".join(choose.choices(SIGNS, k=choose.randrange(14))) for _ in range(2000)):
        want = encoder.library.encode(text, return_type="offset_mapping", return_bytes=True)
        ids, starts, ends = encoder.encode(text)
        assert (ids.tolist(), list(zip(starts.tolist(), ends.tolist(), strict=True))) == (want["ids"], want["offsets"])


def test_models_with_pieces_across_spaces_are_refused():
    model = ModelProto.FromString(_model(False, False))
    model.pieces.add(piece="of▁the", score=0.0)
    with pytest.raises(ValueError, match="across spaces"):
        P.PieceEncoder(model.SerializeToString())


def test_documents(spark):
    docs = B.documents(spark).withColumnRenamed("row", "starts")
    rows = P.encode_pieces(docs, P.model_file()).collect()
    library = P.piece_encoder(P.model_file()).library
    assert len(rows) == len(B.TEXTS) + 1
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids) == (row.text or "")
        data = (row.text or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends, strict=True)) == data
    assert P.encode_pieces(docs.limit(0), P.model_file()).collect() == []
