"""Words of a text as UTF-8 bytes, with ASCII letters in lower case."""

#: ASCII letters become lower case, other ASCII characters but digits a space; the rest stays.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def folded_words(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(FOLD).split()
