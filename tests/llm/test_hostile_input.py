"""Made-up input of the kind that has kept operators busy for ever or stopped them."""

import signal

import pytest

from wordloom.llm import pseudonyms, warc


@pytest.fixture(autouse=True)
def time_limit():
    def stop(*_):
        raise TimeoutError

    signal.signal(signal.SIGALRM, stop)
    signal.alarm(20)
    yield
    signal.alarm(0)


@pytest.mark.parametrize("text", [
    "zİzz.zz@mail7.example.com", "İ@a.com", "token = İİİİİİİİİİİİİİİİİİİİ", "a1İb2K.ß@example.org", "password: ſecretK" + "İ1" * 90,
    "٠١٢٣-٠١-٠١", "192.168.٠.1", "+1 (٥٥٥) 123-4567", "4٥11 1111 1111 1111"])
def test_pseudonyms_of_unusual_letters_and_digits_can_be_undone(text):
    new = pseudonyms.pseudonymised(text, pseudonyms.Permutation(b"key"))
    assert len(new) == len(text) and pseudonyms.pseudonymised(new, pseudonyms.Permutation(b"key", undo=True)) == text


def response(body, http="Content-Type: text/html", more=""):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n{more}\r\n".encode()
    return head + f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body


@pytest.mark.parametrize("size", [b"-6", b"+3", b"0x3", b"1_0", b"", b"zz"])
def test_bad_chunk_sizes_end_the_page(size):
    rows = warc.derive(response(size + b"\r\nabc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"))
    assert [(r["type"], r["block"]) for r in rows] == [("skipped", "undecodable payload")]


@pytest.mark.parametrize("charset", ["undefined", "idna", "punycode", "hex", "no-such", "utf-16"])
def test_charsets_that_decode_no_page(charset):
    about, text = warc.derive(response(b"<p>abc</p>", f"Content-Type: text/html; charset={charset}"))
    assert charset == "utf-16" or text["block"] == "abc"


@pytest.mark.parametrize("http", ["Content-Type: image/png", "Content-Type: text/html\r\nContent-Encoding: br", "Content-Type: application/pdf"])
def test_what_is_no_text_has_metadata_only(http):
    about, = warc.derive(response(b"\x89PNG\x00", http, "WARC-IP-Address: 192.0.2.1\r\n"))
    assert about["type"] == "metadata" and "conversion-record-id" not in about["block"]
    assert "source-header-warc-ip-address: 192.0.2.1" in about["block"].splitlines()
