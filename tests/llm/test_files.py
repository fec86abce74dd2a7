from __future__ import annotations

import pytest

from tocsin.llm.files import open_input_file, writing


def test_writes_are_atomic_and_last_commit_wins(tmp_path):
    path = tmp_path / "part 0 é"
    with pytest.raises(ConnectionError), writing(path.as_uri()) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not path.exists()

    with writing(path.as_uri()) as slow_writer:
        slow_writer.write(b"slow ")
        with writing(path.as_uri()) as fast_writer:
            fast_writer.write(b"quick attempt")
        assert path.read_bytes() == b"quick attempt"
        slow_writer.write(b"attempt")
    with open_input_file(path.as_uri()) as file:
        assert file.read() == b"slow attempt"
