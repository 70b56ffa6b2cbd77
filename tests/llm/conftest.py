import pytest

from tillhouse.llm.sentence_pieces import PieceModel
from tillhouse.llm.vocabularies import SENTENCEPIECE_MODEL_FILE


@pytest.fixture(scope="session")
def vocabulary() -> PieceModel:
    return PieceModel.load(SENTENCEPIECE_MODEL_FILE)
