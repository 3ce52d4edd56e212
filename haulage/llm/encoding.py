"""Token ids of whole texts, with each different stretch of text encoded once."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Known stretches; past that many the encoder forgets the newer half, so its memory is bounded.
MOST_KNOWN = 1_000_000
#: Characters of text looked at together.
BLOCK_CHARACTERS = 8_000_000

#: Stands between stretches while a text is cut; a text that has it is encoded as one.
CUT = "\x1e"

#: White space other than the space and the newline.
_OTHER_BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
#: The apostrophe is left out: it can start a token that goes on with letters.
_MARKS = string.punctuation.replace("'", "")
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_LETTERS = frozenset(re.findall(f"[{_LATIN}]", "".join(map(chr, range(256)))))
_SPACED_WORD = re.compile(f" [{_LATIN}]+")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_NEWLINES = re.compile(r"\n+")


def _cut(text: str) -> str:
    """``text`` with ``CUT`` at every single space between two visible characters, and before newlines.

    No token of a tokenizer that splits words before their space, or drops
    white space, crosses such a place.  Newlines in a row can be one token and
    stay together.
    """
    if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or any(c in text for c in _OTHER_BLANKS):
        return _LONE_SPACE.sub(CUT, text)
    if "\n\n" in text:
        return _NEWLINES.sub(rf"{CUT}\g<0>", text.replace(" ", CUT))
    return text.replace(" ", CUT).replace("\n", f"{CUT}\n")


def _strings(column: pa.Array) -> list[str]:
    """The strings of a column without ``CUT`` in them; many times faster than one by one."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), pa.scalar(CUT, column.type))
    return joined[0].as_py().split(CUT) if len(column) else []


class StretchEncoder:
    """Encodes texts to little-endian 32-bit ids through ``encode``, which takes many short texts at once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MOST_KNOWN):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            # Common stretches are met early, so the older half serves later texts best.
            self.known = dict(islice(self.known.items(), self.most // 2))
            self.marks.clear()
        cut = pc.split_pattern(pa.array([_cut(text) if CUT not in text else "" for text in texts], pa.large_string()), CUT)
        bounds, distinct = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
        # The first stretch of a text has no space before it; a space in front, which no other one has, marks it.
        stretches = _strings(distinct.dictionary)
        places = np.array(distinct.indices, np.int64)
        places[bounds[:-1]] = np.arange(len(stretches), len(stretches) + len(texts))
        stretches += [" " + s for s in _strings(cut.flatten().take(cut.offsets[:-1]))]
        pieces = list(map(self.known.get, stretches))
        gaps = [k for k, ids in enumerate(pieces) if ids is None]
        self._learn(dict.fromkeys(map(stretches.__getitem__, gaps)))
        for k in gaps:
            pieces[k] = self.known[stretches[k]]
        # The ids of all different stretches lie end to end; every stretch of the texts takes its own from there.
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts, sizes = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.append(0, np.cumsum(sizes))
        at = np.repeat(starts - ends[:-1], sizes)
        at += np.arange(len(at))
        data, cuts = np.frombuffer(b"".join(pieces), "<u4")[at].tobytes(), (ends[bounds] * 4).tolist()
        return [self.encode([text])[0] if CUT in text else data[a:b] for text, a, b in zip(texts, cuts, cuts[1:])]

    def _learn(self, new: dict[str, None]) -> None:
        # Marks that end a stretch after a letter are tokens of their own.
        words = [s.rstrip(_MARKS) for s in new]
        ended = [(s, word, s[len(word):]) for s, word in zip(new, words) if len(word) < len(s) and word[-1:] in _LETTERS]
        for s, _, _ in ended:
            del new[s]
        new.update(dict.fromkeys(word for _, word, _ in ended if word not in self.known))
        self.known.update(zip(new, self.encode([s[1:] if s[:1] == " " else s if s[:1] == "\n" else " " + s for s in new])))
        marks = list(dict.fromkeys(marks for _, _, marks in ended if marks not in self.marks))
        self.marks.update(zip(marks, self.encode(marks)))
        self.known.update([(s, self.known[word] + self.marks[marks]) for s, word, marks in ended])


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the letters that have two bytes."""
    from tokenizers import pre_tokenizers

    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {ord(c): spell(c)[0][0] for c in _LETTERS if not c.isascii()}


def tokenizer_encode(definition: str) -> Callable[[list[str]], list[bytes]]:
    """``encode`` for a tokenizer file's content; names of special tokens in a text are ordinary text.

    Short texts are joined and encoded in one call, which is several times faster
    than one call each.  Latin words after a space are joined as they are if the
    vocabulary marks the last token of a word; byte-level ones have no more to cut
    in such a word, so it goes straight to the model.  Other texts are joined by a
    special token.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    joined, plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    mark = "<|endoftext|>"
    end = joined.token_to_id(mark)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    last = np.zeros(joined.get_vocab_size(), bool)
    last[[i for token, i in joined.get_vocab(with_added_tokens=False).items() if suffix and token.endswith(suffix)]] = True
    letters, model = _byte_letters(), joined.model

    def ids_of(text: str) -> np.ndarray:
        return np.array(joined.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 10_000):
            text = "".join(words[at : at + 10_000])
            if suffix:
                ids = ids_of(text)
                ends = np.flatnonzero(last[ids]) + 1
            else:
                tokens = [model.tokenize("\u0120" + word) for word in text.translate(letters)[1:].split(" ")]
                ids, ends = np.array([token.id for own in tokens for token in own], "<u4"), np.cumsum(list(map(len, tokens)))
            data, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
            yield from map(data.__getitem__, map(slice, cuts, cuts[1:]))

    def encode_others(texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 1000):
            some = texts[at : at + 1000]
            special = {k: t for k, t in enumerate(some) if "<|" in t}
            ids = ids_of(mark.join("" if k in special else t for k, t in enumerate(some)))
            cuts = np.flatnonzero(ids == end) * 4
            data = ids.tobytes()
            pieces = [data[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)])]
            for k, text in special.items():
                pieces[k] = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            yield from pieces

    def encode(texts: list[str]) -> list[bytes]:
        lettered = [_SPACED_WORD.fullmatch(t) is not None for t in texts]
        words = encode_words(list(compress(texts, lettered)))
        others = encode_others([t for t, is_word in zip(texts, lettered) if not is_word])
        return [next(words if is_word else others) for is_word in lettered]

    return encode


@lru_cache(maxsize=1)
def tokenizer_encoder(definition: str) -> StretchEncoder:
    """The encoder of a tokenizer file's content; a Python worker keeps it from task to task."""
    return StretchEncoder(tokenizer_encode(definition))
