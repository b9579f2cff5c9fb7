"""Single inputs that must not hold up a task, and results that must not change on them. All texts are made up."""

import os
import random
import time

import pytest

from spatialep.llm.main_text import parse
from spatialep.llm.pieces import PieceEncoder


def lines(page: str) -> list[str]:
    return [text for _, text in sorted(t for node in parse(page) for t in node.texts)]


@pytest.mark.parametrize("part", ["<a ", "<a x=\">\"", "<svg>", "</svg ", "<div>", "<!x", "<button>", "<a '"])
def test_a_megabyte_of_open_tags_is_read_in_seconds(part):
    start = time.monotonic()
    parse(part * (1_000_000 // len(part)))
    parse("<div>" * 50_000 + part * 1000 + "</p>" * 100_000)
    assert time.monotonic() - start < 30


def test_open_tags_quotes_and_formulas():
    assert lines("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>tex</annotation></math> be") == ["Let x=1 be"]
    assert lines('<p title="a > b">one</p><p title="c>two</p>') == ["one", "two"]
    assert lines("<p>1 < 2 and 3 <b") == ["1 < 2 and 3 <b"]
    assert lines("<p>seen<b <!-- hidden") == ["seen<b"]


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceEncoder(file.read())


def test_pieces_of_unbroken_runs_equal_the_library(encoder):
    rng = random.Random(5)
    runs = ["".join(rng.choices("abcdehinorst"[:rng.randint(1, 12)], k=rng.randint(1, 400))) for _ in range(3000)]
    runs += ["日本語のテキスト" * 50, "é" * 300, "x1" * 200, "aAa" * 100]
    for text, ids in zip(runs, encoder.encode(runs), strict=True):
        assert ids.tolist() == [*encoder.library.encode(text), encoder.end_id]


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghij"])
def test_a_million_letters_are_encoded_in_seconds(encoder, letters):
    text = "".join(random.Random(7).choices(letters, k=1_000_000))
    start = time.monotonic()
    ids = encoder.encode([text])[0]
    assert time.monotonic() - start < 30
    assert ids.tolist() == [*encoder.library.encode(text), encoder.end_id]
