"""Test full-text deobfuscation against a reference Viterbi search without pruning."""

import itertools
import math
import random
import string
import sys
import unicodedata
from collections import Counter
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from phasorlake.llm import character_model, queries, viterbi
from phasorlake.llm.character_model import (
    NOTHING,
    ORDER,
    COST_SCALE,
    UNSEEN_LETTER_PROBABILITY,
    CharacterModel,
    count_character_ngrams,
)
from phasorlake.llm.deobfuscation import Deobfuscator
from tests.llm.corpus import EDGE_CASE_TEXTS

START_CONTEXT = " " * (ORDER - 1)


class ReferenceModel:
    """Reference Witten-Bell smoothing and Viterbi decoding, using full contexts as states."""

    def __init__(self, grams):
        self.counts = Counter()
        self.totals = Counter()
        self.kinds = Counter()
        for ngram, weight in [*zip(*grams.to_pydict().values()), (" " * ORDER, 1)]:
            self.counts.update({ngram[start:]: weight for start in range(ORDER)})
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1
        self.chance = cache(self.chance)

    def chance(self, ngram):
        if not ngram:
            return UNSEEN_LETTER_PROBABILITY
        total = self.totals[ngram[:-1]]
        distinct = self.kinds[ngram[:-1]]
        backoff = self.chance(ngram[1:])
        return (
            (self.counts[ngram] + distinct * backoff) / (total + distinct)
            if total
            else backoff
        )

    def least_cost(self, columns):
        paths = {START_CONTEXT: 0.0}
        for candidates in columns:
            next_paths = {}
            for (context, cost), (output, edit_cost) in itertools.product(
                paths.items(), candidates
            ):
                if output and context + output != START_CONTEXT + " ":
                    cost -= math.log(self.chance(context + output))
                    context = START_CONTEXT if output == " " else context[1:] + output
                next_paths[context] = min(
                    cost + edit_cost, next_paths.get(context, math.inf)
                )
            paths = next_paths
        return paths[START_CONTEXT]


@pytest.fixture(scope="module")
def grams(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents").filter("doc_id < 300")
    return count_character_ngrams(docs.selectExpr("doc_id AS key", "text"))


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.large_binary())


def obfuscate(text, rng):
    """Apply random look-alike substitutions, separators and character repetitions to the text."""
    substitutions = dict(zip("oieast", "0134$7"))
    variants = (
        [c] * 6 + [substitutions.get(c, "*"), f"{c} ", f"{c}.", c * 3] for c in text
    )
    return "".join(map(rng.choice, variants))


@pytest.mark.parametrize("max_entries", [viterbi._MAX_ENTRIES, 3000])
def test_decoder_finds_minimum_cost_path(grams, corpus_texts, monkeypatch, max_entries):
    monkeypatch.setattr(viterbi, "_MAX_ENTRIES", max_entries)
    rng = random.Random(0)
    model = CharacterModel(grams)
    reference = ReferenceModel(grams)
    texts = [
        "".join(rng.choices("tthheeoa1305*!. ", k=rng.randint(14, 40)))
        for _ in range(600)
    ]
    texts += [obfuscate(corpus_texts[n][:500], rng) for n in range(20)]
    texts += [
        corpus_texts[20],
        *EDGE_CASE_TEXTS[:-2],
        "a b " * 500,
        "a1" * 400,
        rng.randbytes(500).hex(),
    ]

    deobfuscator = Deobfuscator(model)
    lattice = deobfuscator.lattice(to_binary_array(texts))
    decoded = viterbi.Decoder(model, deobfuscator.readings)(lattice).tolist()
    restored, candidates, selected = (
        deobfuscator.restore(to_binary_array(texts)).to_pylist(),
        [],
        [],
    )
    for character, kind, symbol in zip(
        lattice.characters.tolist(), lattice.kinds.tolist(), decoded
    ):
        outputs = {viterbi.IDENTITY_SYMBOL: chr(character), NOTHING: ""}
        edits = deobfuscator.readings.by_kind[kind]
        candidates.append(
            [
                (outputs[s] if s in outputs else chr(s), cost / COST_SCALE)
                for s, cost in edits
            ]
        )
        selected.append(
            [
                edit
                for edit in candidates[-1]
                if edit[0] == outputs.get(symbol, chr(symbol))
            ]
        )
        if character == ord("\n"):
            assert reference.least_cost(selected) == pytest.approx(
                reference.least_cost(candidates), abs=1e-3
            )
            words = "".join(output for (output, _), in selected).split()
            assert restored.pop(0).decode() == " ".join(words)
            candidates, selected = [], []
    assert not restored


def test_restored_text_is_independent_of_batching(grams, corpus_texts, monkeypatch):
    rng = random.Random(1)
    deobfuscator = Deobfuscator(CharacterModel(grams))
    texts = [obfuscate(corpus_texts[n][:60], rng) for n in range(40)] + EDGE_CASE_TEXTS[
        :8
    ]
    batched = deobfuscator.restore(to_binary_array(texts)).to_pylist()
    monkeypatch.setattr(viterbi, "_SHORT", 0)
    assert [
        deobfuscator.restore(to_binary_array([text]))[0].as_py() for text in texts
    ] == batched


def test_symbol_probabilities_sum_to_at_most_one(grams):
    model = CharacterModel(grams)
    symbols = np.array(sorted({ord(ngram[-1]) for ngram in grams["gram"].to_pylist()}))
    state = np.array([model.start])
    for letter in "thezzq":
        state, _ = model.advance(state, np.array([ord(letter)]))
        _, costs = model.advance(state.repeat(len(symbols)), symbols)
        assert 0.99 < np.exp(-costs / COST_SCALE).sum() < 1.0001


def test_repeated_punctuation_takes_one_model_step_per_edge(grams, monkeypatch):
    model = CharacterModel(grams)
    monkeypatch.setattr(model, "advance", advance_spy := Mock(wraps=model.advance))
    monkeypatch.setattr(
        viterbi, "_cheapest", cheapest_spy := Mock(wraps=viterbi._cheapest)
    )
    Deobfuscator(model).restore(to_binary_array([f"the {'!' * 20} end"] * 40))
    steps = sum(
        len(symbols) for call in advance_spy.call_args_list for symbols in call.args[1:]
    )
    edges = sum(len(call.args[0]) for call in cheapest_spy.call_args_list)
    assert edges <= steps < 1.5 * edges


def test_large_model_with_small_alphabet_avoids_fallback_lookup(monkeypatch):
    rng = random.Random(2)
    ngrams = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=ORDER)) for _ in range(80_000)}
    )
    model = CharacterModel(pa.table({"gram": ngrams, "weight": [1] * len(ngrams)}))
    states = np.arange(len(model._shorter))
    assert len(states) > 80_000
    letters = np.full_like(states, ord("e"))
    model.advance(states[:1], letters[:1])
    monkeypatch.setattr(model, "_look_up", lookup_spy := Mock(wraps=model._look_up))
    model.advance(states, letters)
    lookup_spy.assert_not_called()


@pytest.mark.parametrize("table_size", [100, 20_000, 1 << 22])
def test_advance_is_independent_of_transition_table_size(
    grams, monkeypatch, table_size
):
    monkeypatch.setattr(character_model, "_COMMON_STEPS", table_size)
    rng = np.random.default_rng(3)
    model = CharacterModel(grams)
    starts = rng.integers(len(model._shorter), size=20_000)
    symbols = rng.choice([NOTHING, *map(ord, "theandor  éж語")], (ORDER, len(starts)))
    states, costs = starts, 0
    for length, step_symbols in enumerate(symbols, 1):
        states, step_costs = model._look_up(states, step_symbols)
        costs = costs + step_costs
        assert np.array_equal(model.advance(starts, *symbols[:length]), [states, costs])


def test_whitespace_between_words_collapses_to_one_lattice_column(grams):
    rng = random.Random(4)
    invisible = "\N{SOFT HYPHEN}\N{ZERO WIDTH NON-JOINER}\N{WORD JOINER}"
    spaces = [*filter(str.isspace, map(chr, range(sys.maxunicode + 1)))]
    # Synthetic data: whitespace, control characters and letters that change under normalisation.
    alphabet = [*spaces, *invisible, *"aB1.\0\x7fİΣﬁ¨" * 3]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)]
    visible = (text.translate(dict.fromkeys(map(ord, invisible))) for text in texts)
    lines = (
        " ".join(unicodedata.normalize("NFKC", text).lower().split())
        for text in visible
    )
    columns = (
        Deobfuscator(CharacterModel(grams)).lattice(to_binary_array(texts)).characters
    )
    assert "".join(map(chr, columns)) == "".join(line + "\n" for line in lines)
