"""Captures are checked against the list of their own day."""

from datetime import date, timedelta
import random

from reelcart.llm.url_filters import active_entries

START = date(2024, 1, 20)


def expected(url, fetched, changes):
    host = (url or "").split("://")[-1].split("/")[0].split("@")[-1].split(":")[0].lower() if "://" in (url or "") else ""
    parts, found = host.split("."), None
    for i in range(len(parts) if host and fetched else 0):
        domain, status = ".".join(parts[i:]), {}
        for entry, day, listed in changes:
            if entry and entry.lower() == domain and day and listed is not None and day <= fetched:
                status[day] = status.get(day, False) or listed
        if found is None and status and status[max(status)]:
            found = domain
    return found


def test_against_every_change(spark):
    draw = random.Random(2)
    domains = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com"]
    day = lambda: START + timedelta(days=draw.randrange(120))
    changes = [(draw.choice(domains[:4]), day(), draw.random() < 0.6) for _ in range(60)]
    changes += [("COM", START + timedelta(days=115), True), (None, START, True), ("b.org", None, True), ("b.org", START, None)]
    urls = ["http://" + d + draw.choice(["", "/p", ":80/", "/a.com"]) for d in domains] + [
        "https://u@X.a.com/q", "http://nota.com/", "ftp://b.org?x", "b.org", "", None]
    captures = [(i, draw.choice(urls), day()) for i in range(400)] + [(900, "http://a.com", None), (901, None, START)]
    frame = spark.createDataFrame([(*c, "old") for c in captures], "page_id int, url string, fetched date, entry string")
    listed = spark.createDataFrame(changes, "entry string, day date, listed boolean")
    rows = {r.page_id: r for r in active_entries(frame, listed).collect()}
    assert len(rows) == len(captures)
    urls_cut = {i: (u or "").split("?")[0] for i, u, _ in captures}
    for i, _, fetched in captures:
        want = expected(urls_cut[i], fetched, changes)
        assert (rows[i].entry, rows[i].blocked) == (want, want is not None)
    assert active_entries(frame.limit(0), listed).count() == 0
    assert active_entries(frame, listed.limit(0)).where("blocked").count() == 0
