"""Token ids of whole texts, with a word cache in front of the tokenizers library.

Both supported tokenizer kinds never join characters across the white space
between two words, so a text's ids are the ids of its words one after another.
Words repeat far more often than texts; each Python worker keeps the ids of the
words it has seen and asks the library only for new ones.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

#: Words kept by one worker, about 200 MB. Words met after that are encoded each time.
CACHE_WORDS = 800_000

#: Characters that Python takes for white space and the tokenizers do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: A word with the space before it, or white space not followed by a word.
_SPACED_WORD = re.compile(r" ?\S+|\s+(?!\S)|\s+")


class WordEncoder:
    """Encodes texts to ids packed as little-endian unsigned integers of 16 or 32 bits."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        self.split = self._splitter(spec)
        # What special strings such as <|endoftext|> begin with; a text that holds one is encoded whole.
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = os.path.commonprefix(special)
        if special and not self.special:
            self.split = None
        self.lowers = '{"type": "Lowercase"}' in json.dumps(spec.get("normalizer"))
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _splitter(spec: dict):
        """How texts may be cut into words; None when only whole texts are safe."""
        pre = spec.get("pre_tokenizer") or {}
        if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") \
                and not spec.get("normalizer"):
            return _SPACED_WORD.findall
        first = (pre.get("pretokenizers") or [{}])[0]
        if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") \
                and r"|[^\s\p{L}\p{N}]+" in first["pattern"].get("Regex", ""):
            return str.split
        return None

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _stem(self, word: str) -> tuple[str, str]:
        """The word as the vocabulary sees it, without a mark that is always a token of its own."""
        if self.lowers and word.isascii():
            word = word.lower()
        if word[-1] in ".,!" and word[-2:-1].isalpha() and word.isascii():
            return word[:-1], word[-1]
        return word, ""

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Ids of words not seen before."""
        cut = {w: self._stem(w) for w in new}
        ask = [w for w in {x for both in cut.values() for x in both if x} if w not in self.known]
        ids = {"": b""} | dict(zip(ask, self._encode(ask)))
        if len(self.known) < CACHE_WORDS:
            self.known.update(ids)
        return {w: b"".join([ids[x] if x in ids else self.known[x] for x in both]) for w, both in cut.items()}

    def encode(self, texts: list[str], end_id: int | None = None) -> list[bytes]:
        """Packed ids of each text, with ``end_id`` after the last if given."""
        end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        known, out = self.known, []
        for text in texts:
            if self.split is None or self.special and self.special in text or _ODD_SPACE.search(text):
                out.append(self._encode([text])[0] + end)
                continue
            words = self.split(text)
            new = [w for w in set(words) if w not in known]
            look = known
            if new:
                ids = self._learn(new)
                if len(known) < CACHE_WORDS:
                    known.update(ids)
                else:
                    look = {w: known[w] for w in words if w in known} | ids
            out.append(b"".join([look[w] for w in words]) + end)
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file; it lives as long as the worker."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
