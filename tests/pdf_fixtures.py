"""Writes small PDF files for tests: text pages drawn with the standard text
operators, optionally Flate-compressed, plus deliberately broken files."""

import zlib


def _escape(s: str) -> bytes:
    b = s.encode("cp1252")
    return b.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")


def pdf_bytes(pages: list[list[str]], compress: bool = True, broken_page: int | None = None) -> bytes:
    """A PDF whose page i shows the lines ``pages[i]``.  With ``broken_page``,
    that page's content stream is corrupted (made up for the test)."""
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>", None,
            b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"]
    kids = []
    for i, lines in enumerate(pages):
        content = b"BT /F1 10 Tf 12 TL 72 740 Td\n" + b"".join(
            b"(" + _escape(line) + b") Tj T*\n" for line in lines) + b"ET" if lines else b"q Q"
        if compress:
            data = zlib.compress(content)
            if broken_page == i:
                data = data[:5] + b"\x00garbage" + data[5:]
            head = b"<< /Length %d /Filter /FlateDecode >>" % len(data)
        else:
            data = content
            head = b"<< /Length %d >>" % len(data)
        objs.append(head + b"\nstream\n" + data + b"\nendstream")
        content_no = len(objs)
        objs.append(b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] "
                    b"/Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>" % content_no)
        kids.append(len(objs))
    objs[1] = b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % k for k in kids) + \
        b"] /Count %d >>" % len(kids)
    out = bytearray(b"%PDF-1.4\n")
    offsets = []
    for n, body in enumerate(objs, start=1):
        offsets.append(len(out))
        out += b"%d 0 obj\n" % n + body + b"\nendobj\n"
    xref = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f \n" % (len(objs) + 1)
    out += b"".join(b"%010d 00000 n \n" % o for o in offsets)
    out += b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objs) + 1, xref)
    return bytes(out)
