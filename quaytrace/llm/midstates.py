"""SHA-256 over many hash-tree nodes at once, with states that are kept and resumed.

A node's digest enters its parent as 64 hexadecimal characters, which is just
one SHA-256 block. So the state before each child is the eight words between
two blocks, and it can be stored, sent to another machine and continued there.
"""

from __future__ import annotations

import numpy as np

# Children of a full parent.
FAN_OUT = 8
# What a parent keeps for one child: the state before it, the digests of the others in
# order, its place, and the number of children (0: a lone node, passed on unhashed).
SLOT = np.dtype([("state", "u4", 8), ("others", "u1", (FAN_OUT - 1, 32)), ("place", "u4"), ("children", "u4")])

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, int(n ** 0.5) + 1))]
_ROUNDS = np.array([int(p ** (1 / 3) % 1 * 2 ** 32) for p in _PRIMES], np.uint32)
_START = np.array([int(p ** 0.5 % 1 * 2 ** 32) for p in _PRIMES[:8]], np.uint32)
_HEX = np.frombuffer("".join(f"{b:02x}" for b in range(256)).encode(), np.uint8).reshape(256, 2)
# Messages worked on together, few enough for their words to stay in the processor's cache.
_LANES = 4096


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return x >> np.uint32(by) | x << np.uint32(32 - by)


def _absorbed(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """``states`` (8 words a row) after one block each (16 words a row)."""
    if len(states) > _LANES:
        return np.concatenate([_absorbed(states[i: i + _LANES], blocks[i: i + _LANES]) for i in range(0, len(states), _LANES)])
    words = list(np.ascontiguousarray(blocks.T))
    for i in range(48):
        near, far = words[i + 1], words[i + 14]
        words.append(words[i] + (_turned(near, 7) ^ _turned(near, 18) ^ near >> np.uint32(3)) + words[i + 9]
                     + (_turned(far, 17) ^ _turned(far, 19) ^ far >> np.uint32(10)))
    before = np.ascontiguousarray(states.T)
    a, b, c, d, e, f, g, h = before
    for constant, word in zip(_ROUNDS, words):
        step = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (e & f ^ ~e & g) + constant + word
        a, b, c, d, e, f, g, h = (step + (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + (a & b ^ a & c ^ b & c),
                                  a, b, c, d + step, e, f, g)
    return (before + np.stack([a, b, c, d, e, f, g, h])).T


def _with_child(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """``states`` after the text of one digest (32 bytes a row) each."""
    return _absorbed(states, _HEX[digests].reshape(len(digests), 64).view(">u4").astype(np.uint32))


def _ended(states: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The digests of parents whose children have all been absorbed."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 0x80000000, children * 512
    return _absorbed(states, last).astype(">u4", order="C").view(np.uint8).reshape(-1, 32)


def grown(digests: np.ndarray, children: np.ndarray, lone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parents of ``digests``, which lie in order, ``children`` of them to each parent.

    Returns the parents' digests and a ``SLOT`` for every child. A ``lone``
    parent takes over its only child's digest.
    """
    first = np.cumsum(children) - children
    parent = np.repeat(np.arange(len(children)), children)
    slots = np.zeros(len(digests), SLOT)
    slots["place"] = np.arange(len(digests)) - first[parent]
    slots["children"] = np.where(lone, 0, children)[parent]
    for other in range(FAN_OUT - 1):
        place = other + (other >= slots["place"])
        there = place < children[parent]
        slots["others"][there, other] = digests[(first[parent] + place)[there]]
    states = np.tile(_START, (len(children), 1))
    for place in range(FAN_OUT):
        open_ = np.flatnonzero(children > place)
        slots["state"][first[open_] + place] = states[open_]
        states[open_] = _with_child(states[open_], digests[first[open_] + place])
    found = _ended(states, children)
    found[lone] = digests[first[lone]]
    return found, slots


def resumed(digests: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The parents' digests if each slot's child had the given digest.

    The kept state goes on with that digest and the siblings to its right;
    those to its left are not read again.
    """
    states, out = slots["state"].copy(), digests.copy()
    hashed = np.flatnonzero(slots["children"])
    states[hashed] = _with_child(states[hashed], digests[hashed])
    for other in range(FAN_OUT - 1):
        right = np.flatnonzero((other >= slots["place"]) & (other + 1 < slots["children"]))
        states[right] = _with_child(states[right], slots["others"][right, other])
    out[hashed] = _ended(states[hashed], slots["children"][hashed])
    return out
