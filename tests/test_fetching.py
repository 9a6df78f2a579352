import io
import urllib.error
import urllib.request
import urllib.response
from dataclasses import dataclass, replace
from email.message import Message
from itertools import pairwise

import pytest

from tests.builders import article
from tests.support import at, frame, collect_tuples
from tickerloom.plans import fetching
from tickerloom.schemas import ARTICLE_PAGES, NEWS, NEWS_RESPONSES, WATCHLIST
from tickerloom.sources.http import FEED_POLICY, FetchPolicy, HttpFetcher, fetch_urls


@dataclass
class FakeClock:
    seconds: float = at().timestamp()

    def time(self):
        return self.seconds

    def sleep(self, seconds):
        self.seconds += seconds


def scripted(request, attempt, timeout):
    """Simulate a fetch, treating the URL as a comma-separated list of outcomes, one per attempt."""
    outcome = request["url"].split(",")[attempt - 1]
    if outcome == "slow":
        raise TimeoutError
    return int(outcome), f"answer {attempt} within {timeout}"


def make_urls_df(spark, *urls):
    return frame(spark, "url string", [(url,) for url in urls])


def test_retries_errors_with_backoff_without_failing_the_job(spark):
    requests_df = make_urls_df(
        spark, "200", "slow,429,301", "404,404,404", "500,500,slow", "bad,bad,bad"
    )
    fetched_df = fetch_urls(requests_df, scripted, FetchPolicy(wait=0))
    assert collect_tuples(
        fetched_df.filter("is_last_try"), "url", "tries", "http_status", "error", "body"
    ) == [
        ("200", 1, 200, None, "answer 1 within 15"),
        ("404,404,404", 3, 404, "http_error", "answer 3 within 15"),
        ("500,500,slow", 3, None, "timeout", None),
        ("bad,bad,bad", 3, None, "no_answer", None),
        ("slow,429,301", 3, 301, None, "answer 3 within 15"),
    ]
    backoff_df = fetch_urls(
        make_urls_df(spark, "429,429,200"), scripted, FetchPolicy(wait=60), FakeClock()
    )
    assert collect_tuples(backoff_df, "fetched_at", "http_status") == [
        (at(), 429),
        (at(1), 429),
        (at(1 + 2), 200),
    ]


def test_feed_policy_does_not_retry_permanent_errors(spark):
    fetched_df = fetch_urls(
        make_urls_df(spark, "401,200", "404,200", "500,200"),
        scripted,
        FEED_POLICY,
        FakeClock(),
    )
    assert collect_tuples(fetched_df.filter("is_last_try"), "http_status", "tries") == [
        (200, 2),
        (401, 1),
        (404, 1),
    ]


def test_http_429_pauses_other_tasks(spark, tmp_path):
    policy = FetchPolicy(
        tries=1, wait=60, threads=1, pause_folder=f"file:{tmp_path}/pauses"
    )
    assert collect_tuples(
        fetch_urls(make_urls_df(spark, "429"), scripted, policy, FakeClock()),
        "fetched_at",
    ) == [(at(),)]
    assert collect_tuples(
        fetch_urls(make_urls_df(spark, "200"), scripted, policy, FakeClock()),
        "fetched_at",
    ) == [(at(1),)]


def test_rate_limit_is_enforced_across_tasks(spark):
    requests_df = make_urls_df(
        spark, *(f"{'429,' * (n % 3)}200,{n}" for n in range(60))
    )
    fetched_df = fetch_urls(requests_df, scripted, FEED_POLICY, FakeClock())
    timestamps = [
        fetched_at.timestamp()
        for (fetched_at,) in collect_tuples(fetched_df, "fetched_at")
    ]
    num_calls = 120
    assert (
        len(timestamps) == num_calls
        and min(later - earlier for earlier, later in pairwise(timestamps)) >= 12
    )
    assert (
        (num_calls - 1) * 12 <= timestamps[-1] - at().timestamp() < 2 * num_calls * 12
    )


def test_rate_limit_is_enforced_with_real_clock(spark):
    policy = FetchPolicy(calls_per_minute=600, tasks=3)
    fetched_df = fetch_urls(
        make_urls_df(spark, *(f"200,{n}" for n in range(21))), scripted, policy
    )
    timestamps = [
        fetched_at.timestamp()
        for (fetched_at,) in collect_tuples(fetched_df, "fetched_at")
    ]
    assert timestamps[-1] - timestamps[0] > 1.5


def test_fetch_policy_rejects_zero_tries():
    with pytest.raises(ValueError, match="not positive"):
        FetchPolicy(tries=0)


def test_duplicate_url_is_fetched_once_and_stored(spark, lake):
    news = [
        article(str(n), article_url=url)
        for n, url in enumerate(["200", "200", "", None])
    ]
    fetched_df = fetching.fetch_pages(
        lake, fetching.build_page_requests(frame(spark, NEWS, news)), scripted
    )
    assert collect_tuples(fetched_df, "url", "article_count") == [("200", 2)]
    assert collect_tuples(lake.table(ARTICLE_PAGES).read(), "http_status", "html") == [
        (200, "answer 1 within 15")
    ]


def test_http_fetcher_reports_http_errors_and_timeouts(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/html; charset=latin-1"

    def fake_urlopen(request, timeout):
        if request.full_url.endswith("slow"):
            raise urllib.error.URLError(TimeoutError())
        if "X-key" not in request.unredirected_hdrs:
            raise urllib.error.HTTPError(
                request.full_url, 403, "Forbidden", headers, io.BytesIO(b"no")
            )
        return urllib.response.addinfourl(
            io.BytesIO(b"caf\xe9"), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy API key, not a real credential.
    assert HttpFetcher({"X-Key": "test"})({"url": "https://a.example"}, 1, 1) == (
        200,
        "café",
    )
    assert HttpFetcher()({"url": "https://a.example"}, 1, 1) == (403, "no")
    with pytest.raises(TimeoutError):
        HttpFetcher()({"url": "https://a.example/slow"}, 1, 1)
    with pytest.raises(ValueError, match="Not a web address"):
        HttpFetcher()({"url": "file:///notes.txt"}, 1, 1)
