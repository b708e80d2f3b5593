"""The tokenizers that packing and alignment use."""

from __future__ import annotations

import base64
import os
from functools import cache

import sentencepiece
import tiktoken
import tokenizers

BYTE_BPE, BYTE_BPE_RANKS, PIECE_BPE = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits a text into words.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANK = 5000


class ByteBpe:
    """Ids of the byte-level vocabulary in ``folder``. If ``special``, the string
    :data:`END_OF_TEXT` in a text is one token; else it is ordinary text.

    ``tiktoken`` gives the ids of ``tokenizers`` in a third of the time, but
    overflows its stack on very long white space. Such texts go to ``tokenizers``.
    """

    def __init__(self, folder: str, special: bool):
        with open(os.path.join(folder, BYTE_BPE_RANKS), "rb") as f:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self._careful = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTE_BPE))
        self._careful.encode_special_tokens = not special
        own = {END_OF_TEXT: self._careful.token_to_id(END_OF_TEXT)} if special else {}
        self._special = set(own)
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=own)

    def encode(self, text: str) -> list[int]:
        # White space of twice this length covers one of these stretches.
        if len(text) >= 2 * _BLANK and any(text[i:i + _BLANK].isspace() for i in range(0, len(text), _BLANK)):
            return self._careful.encode(text, add_special_tokens=False).ids
        if self._special and END_OF_TEXT in text:
            return self._fast.encode(text, allowed_special=self._special, disallowed_special=())
        return self._fast.encode_ordinary(text)


class PieceBpe:
    """Ids of the piece vocabulary in ``folder``; ``tokens`` has the bytes that
    each piece stands for."""

    def __init__(self, folder: str):
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
        self.encode = model.encode
        self.tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


@cache
def byte_bpe(folder: str, special: bool = True) -> ByteBpe:
    return ByteBpe(folder, special)


@cache
def piece_bpe(folder: str) -> PieceBpe:
    return PieceBpe(folder)
