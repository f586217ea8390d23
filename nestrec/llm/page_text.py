"""Main text of web pages: a bidirectional LSTM labels every block in the light of the whole page."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestrec.llm import page_layouts
from nestrec.llm.page_blocks import VECTOR_SIZE, blocks, vectors

HIDDEN = 16
BATCH_BLOCKS = 20_000       # blocks, with padding, that are labelled at once

Weights = dict[str, np.ndarray]


def _gates(z: np.ndarray) -> tuple[np.ndarray, ...]:
    gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
    return *np.split(gates, 3, axis=1), np.tanh(z[:, 3 * HIDDEN:])


def _run(z: np.ndarray, recurrent: np.ndarray, steps: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM over ``z``, its projected input by page, position and gate."""
    h = c = np.zeros((len(z), HIDDEN), np.float32)
    out = np.empty((*z.shape[:2], HIDDEN), np.float32)
    for t in range(z.shape[1]):
        i, f, o, g = _gates(z[:, t] + h @ recurrent)
        before, c = (h, c), f * c + i * g
        h = out[:, t] = o * np.tanh(c)
        if steps is not None:
            steps.append((i, f, o, g, c, *before))
    return out


def _run_back(d_out: np.ndarray, recurrent: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected input and the recurrent weights, from those of the hidden states."""
    dh = dc = np.zeros((len(d_out), HIDDEN), np.float32)
    d_z, d_recurrent = np.empty((*d_out.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    for t in range(d_out.shape[1] - 1, -1, -1):
        i, f, o, g, c, h_before, c_before = steps[t]
        dh, squashed = dh + d_out[:, t], np.tanh(c)
        dc = dc + dh * o * (1 - squashed ** 2)
        d_z[:, t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        d_recurrent += h_before.T @ d_z[:, t]
        dh, dc = d_z[:, t] @ recurrent.T, dc * f
    return d_z, d_recurrent


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages in one array, which positions are real, and for each page the order that reverses it."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), VECTOR_SIZE), np.float32)
    for row, page in zip(x, pages, strict=True):
        row[:len(page)] = page
    at = np.arange(lengths.max())
    return x, at < lengths[:, None], np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def _logits(w: Weights, x: np.ndarray, turned: np.ndarray, steps: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Score of every block, and the states of both directions it comes from."""
    rows = np.arange(len(x))[:, None]
    ahead = _run(x @ w["in_ahead"], w["ahead"], None if steps is None else steps["ahead"])
    back = _run((x @ w["in_back"])[rows, turned], w["back"], None if steps is None else steps["back"])[rows, turned]
    states = np.concatenate([ahead, back, x], axis=2)
    return states @ w["out"], states


@lru_cache(maxsize=2)
def trained(pages: int = 1600, rounds: int = 8, seed: int = 7) -> Weights:
    """Weights fitted to made-up pages by gradient descent (Adam); the same arguments give the same weights."""
    rng = np.random.default_rng(seed)
    examples = []
    for page, main in page_layouts.pages(pages, seed):
        found = blocks(page)
        examples.append((vectors(found), np.array([text in main for text, _, _ in found], np.float32)))
    examples.sort(key=lambda e: len(e[1]))
    w = {n: rng.normal(0, 0.1, shape).astype(np.float32) for n, shape in {
        "in_ahead": (VECTOR_SIZE, 4 * HIDDEN), "in_back": (VECTOR_SIZE, 4 * HIDDEN), "ahead": (HIDDEN, 4 * HIDDEN),
        "back": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN + VECTOR_SIZE,)}.items()}
    mean, square, step = {n: np.zeros_like(a) for n, a in w.items()}, {n: np.zeros_like(a) for n, a in w.items()}, 0
    batches = [examples[i:i + 24] for i in range(0, len(examples), 24)]
    for _ in range(rounds):
        for b in rng.permutation(len(batches)):
            x, real, turned = _padded([e[0] for e in batches[b]])
            want = np.zeros(real.shape, np.float32)
            want[real] = np.concatenate([e[1] for e in batches[b]])
            steps: dict = {"ahead": [], "back": []}
            score, states = _logits(w, x, turned, steps)
            error = (1 / (1 + np.exp(-score)) - want) * real / real.sum()
            d_states = error[..., None] * w["out"][:2 * HIDDEN]
            rows = np.arange(len(x))[:, None]
            gradient = {"out": np.einsum("bt,bts->s", error, states)}
            for name, part in (("ahead", d_states[..., :HIDDEN]), ("back", d_states[..., HIDDEN:][rows, turned])):
                d_z, gradient[name] = _run_back(part, w[name], steps[name])
                d_z = d_z if name == "ahead" else d_z[rows, turned]
                gradient[f"in_{name}"] = x.reshape(-1, VECTOR_SIZE).T @ d_z.reshape(-1, 4 * HIDDEN)
            step += 1
            for n, g in gradient.items():
                mean[n] = 0.9 * mean[n] + 0.1 * g
                square[n] = 0.99 * square[n] + 0.01 * g * g
                w[n] -= 0.01 * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
    return w


def main_texts(pages: list[str | None], weights: Weights) -> list[str]:
    """Main text of each page, its blocks joined by line breaks; empty if there is none."""
    found = [blocks(p) for p in pages]
    texts, waiting = [""] * len(pages), []

    def settle() -> None:
        if waiting:
            x, _, turned = _padded([vectors(found[i]) for i in waiting])
            for i, scores in zip(waiting, _logits(weights, x, turned)[0], strict=True):
                texts[i] = "\n".join(text for (text, _, _), s in zip(found[i], scores, strict=False) if s > 0)
            waiting.clear()
    for i in sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i])):
        if (len(waiting) + 1) * len(found[i]) > BATCH_BLOCKS:
            settle()
        waiting.append(i)
    settle()
    return texts


def extract(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of its column ``page`` in ``text`` instead of the markup.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out;
    blocks of the article follow each other on lines of their own, whole. A null, empty or textless
    page gives an empty text. A column that is named ``text`` already is replaced; an empty table
    gives an empty result. The labeller is trained first, on pages made up for it.
    """
    weights = trained()

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t for i in range(0, len(batch), 500) for t in main_texts(list(batch.iloc[i:i + 500]), weights)], dtype="object")
    return pages.withColumn(text, main_text(page)).drop(page)
