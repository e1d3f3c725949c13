"""Token ids of words, each distinct word encoded once."""

import struct

MEMORY = 250_000  # words and parts of words that come in before those not met meanwhile are forgotten


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others, in
    order, for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder(dict):
    """Encodes words by a byte-level ``tokenizer`` that splits them into runs by ``pattern``.

    In printable words below U+0300, where no characters compose, ``pattern`` finds the runs here
    and the tokenizer's model encodes each one once. All other words, and those that hold a special
    token, pass through the whole tokenizer. Ids are little-endian 32-bit integers.

    The dictionary holds the ids of the words met lately. Frequent words stay in it however many
    rare ones pass through.
    """

    def __init__(self, tokenizer, pattern: str, lower: bool = False):
        import regex

        super().__init__({"": b""})
        self.tokenizer, self.lower = tokenizer, lower
        self.model = tokenizer.model
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pattern = regex.compile(pattern)
        self.letters = dict(enumerate(byte_characters()))
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words in a row."""
        found = []
        for words in texts:
            if len(self) > MEMORY:
                self.older = dict(self)
                self.clear()
                self[""] = b""
            found.append(b"".join(map(self.__getitem__, words)))
        return found

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            if (word.isascii() or max(word) < "\u0300") and word.isprintable() and not self.special.search(word):
                found = b"".join([self.get(run) or self.older.get(run) or self._run(run) for run in self._runs(word)])
            else:
                ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
                found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def _runs(self, word: str) -> list[str]:
        if self.lower:
            word = word.lower()
        if word[word[0] == " " :].isalpha():
            return [word]
        if word[-1] in ".," and word[word[0] == " " : -1].isalpha():
            return [word[:-1], word[-1]]
        return self.pattern.findall(word)

    def _run(self, run: str) -> bytes:
        name = run.replace(" ", self.letters[32]) if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(name)]
        self[run] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found
