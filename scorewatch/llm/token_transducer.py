"""A tokenizer compiled into a deterministic transducer whose arcs carry token counts.

The transducer reads bytes. It knows tokenizers that ignore case, split a text into runs of
letters, single digits, runs of other signs and English contractions, and merge pairs within
each of these pieces. Its states are compiled when first met. Two beginnings of a piece share
a state if no continuation can tell them apart: the longest ending that may still grow into a
token is the same, and so are the last tokens, and the counts, at every place within it.

White space leads from every state to the first one. So a chunk of text that holds some maps
all states to one, and the others pass on the state before them. All chunks are read at once,
from their first white space on; then the words that their edges cut are read from the state
that the chunks before them leave.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers.models import BPE

#: How the supported tokenizers split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
#: The signs by which byte-level vocabularies spell bytes: printable ones stand for themselves,
#: the others for the signs from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

SPACE = 0
#: The letters that UTF-8 spells with 0xC3, in lower case, take codes that ASCII leaves free.
HIGH = dict(zip([0xC3, *range(0x9F, 0xC0)], [*range(0x01, 0x20), *range(0x41, 0x5B)]))
BYTES = {code: byte for byte, code in HIGH.items()}
#: The code of each byte, in lower case; white space is SPACE.
CODES = np.arange(256, dtype=np.uint8)
CODES[0x41:0x5B] += 0x20
CODES[list(HIGH)] = list(HIGH.values())
CODES[0x80:0x9F] = CODES[0xA0:0xBF]
CODES[[*range(0x09, 0x0E), 0x20]] = SPACE
WIDTH = 128
#: Bytes that the transducer does not read: controls, and all but ASCII and the letters of 0xC3.
UNREAD = np.zeros(256, bool)
UNREAD[[*range(0x09), *range(0x0E, 0x20), 0x7F, 0x97, 0xB7]] = True
UNREAD[0xC0:] = True
UNREAD[0xC3] = False
#: An arc holds the next state and, in its lowest byte, the tokens that it adds plus this.
ZERO = 128


class Transducer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitters = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [{}])
        end = model.get("end_of_word_suffix")
        if not end or splitters[0].get("pattern") != {"Regex": SPLIT}:
            raise ValueError(f"{path} does not split texts in the way that the transducer knows")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.whole = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)
        self.part = BPE(vocab=model["vocab"], merges=[m for m in merges if not m[1].endswith(end)])
        stems = (t.removesuffix(end) if t.endswith(end) else t[:-1] for t in model["vocab"])
        self.beginnings = {stem[:n] for stem in stems for n in range(len(stem) + 1)}
        #: Of each state: the kind of its piece, a beginning that leads there, and the last token
        #: and the number of tokens at each place from which a later token may start.
        self.states: list[tuple[str, str, tuple]] = [("", "", ((-1, 0),))]
        self.numbers: dict[tuple, int] = {("", "", ()): 0}
        self.arcs = np.full((1024, WIDTH), -1, np.int32)

    def state(self, kind: str, text: str, marks: tuple, key: tuple) -> int:
        number = self.numbers.setdefault((kind, *key), len(self.states))
        if number == len(self.states):
            self.states.append((kind, text, marks))
            if number == len(self.arcs):
                self.arcs = np.concatenate([self.arcs, np.full_like(self.arcs, -1)])
        return number

    def grow(self, kind: str, text: str, marks: tuple, sign: str) -> tuple[int, int]:
        """Read one more sign of a piece: the next state and the tokens that the sign adds."""
        text += sign
        tokens = self.part.tokenize(text)
        ending = text[-len(marks):]
        while ending not in self.beginnings:
            ending = ending[1:]
        kept = (*marks, (tokens[-1].id, len(tokens)))[-len(ending) - 1:]
        key = (ending, tuple((last, n - len(tokens)) for last, n in kept))
        return self.state(kind, text, kept, key), len(tokens) - marks[-1][1]

    def arc(self, state: int, code: int) -> tuple[int, int]:
        """Compile an arc: the next state and the tokens that the code adds."""
        kind, text, marks = self.states[state]
        byte = BYTES.get(code, code)
        sign = chr(BYTE_SIGNS.get(byte, byte))
        if code == SPACE:
            sort = "space"
        elif code in BYTES or sign.isalpha():
            sort = "letters"
        else:
            sort = "digit" if sign.isdigit() else "marks"

        if kind == "apostrophe":  # may begin a contraction; none of its tokens are counted yet
            if text + sign in CONTRACTIONS:
                return 0, len(self.whole.tokenize(text + sign))
            if any(c.startswith(text + sign) for c in CONTRACTIONS):
                return self.state(kind, text + sign, (), (text + sign,)), 0
            if text == "'" and sort == "marks":
                begun, n = self.grow("marks", "", ((-1, 0),), "'")
                after, more = self.arc(begun, code)
                return after, n + more
            begun, n = self.arc(0, ord(text[1])) if text[1:] else (0, 0)
            after, more = self.arc(begun, code)
            return after, len(self.whole.tokenize("'")) + n + more
        if kind == sort:
            return self.grow(kind, text, marks, sign)
        if kind:
            after, n = self.arc(0, code)
            return after, len(self.whole.tokenize(text)) - marks[-1][1] + n
        if sort == "space":
            return 0, 0
        if sort == "digit":
            return 0, len(self.whole.tokenize(sign))
        if sign == "'":
            return self.state("apostrophe", sign, (), (sign,)), 0
        return self.grow(sort, text, marks, sign)

    def follow(self, states: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The arcs that leave some states by one code each."""
        places = states * WIDTH + column
        arcs = self.arcs.ravel().take(places)
        if len(arcs) and arcs.min() < 0:
            for place in np.unique(places[arcs < 0]).tolist():
                after, added = self.arc(*divmod(place, WIDTH))
                self.arcs.ravel()[place] = after << 8 | added + ZERO
            arcs = self.arcs.ravel().take(places)
        return arcs

    def added(self, data: np.ndarray, chunk: int) -> np.ndarray:
        """The tokens that each code adds. The data holds codes and must end with SPACE."""
        lanes = -(-len(data) // chunk)
        padded = np.full(lanes * chunk, SPACE, np.uint8)
        padded[:len(data)] = data
        grid = padded.reshape(lanes, chunk)
        synced = np.logical_or.accumulate(grid == SPACE, axis=1)
        synced[:1] = True
        made = np.empty((chunk, lanes), np.int8)
        states = np.zeros(lanes, np.int64)
        for row, column in zip(made, np.ascontiguousarray(np.where(synced, grid, SPACE).T)):
            arcs = self.follow(states, column)
            row[:] = (arcs & 255) - ZERO
            states = (arcs >> 8).astype(np.int64)
        made = made.T.ravel()

        known = np.flatnonzero(synced[:-1, -1])
        at, states = (known + 1) * chunk, states[known]
        while len(at) > 8:
            column = padded[at]
            arcs = self.follow(states, column)
            made[at] = (arcs & 255) - ZERO
            on = column != SPACE
            at, states = at[on] + 1, (arcs[on] >> 8).astype(np.int64)
        for place, state in zip(at.tolist(), states.tolist()):  # a few long words
            end = place + int(np.argmax(padded[place:] == SPACE)) + 1
            steps = []
            for code in padded[place:end].tolist():
                arc = self.arcs.item(state, code)
                if arc < 0:
                    arc = int(self.follow(np.array([state]), np.array([code]))[0])
                steps.append((arc & 255) - ZERO)
                state = arc >> 8
            made[place:end] = steps
        return made[:len(data)]
