import pytest

from airside.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel.load()
