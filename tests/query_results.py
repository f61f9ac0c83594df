"""Helpers to run named queries concurrently, since one small query leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

from gavel.plans.index import get_named_queries


def selected_cases(request):
    """Return the parameters of each test selected to run in the requesting module."""
    return [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]


class QueryResultCache:
    """Runs each query in the background, once per session and dataset, and caches the result."""

    def __init__(self):
        self.pool = ThreadPoolExecutor(4)
        self.running = {}

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.pool.shutdown(cancel_futures=True)

    def start(self, name, spark, data_dir):
        cache_key = name, spark, data_dir
        if cache_key not in self.running:
            query = get_named_queries()[name]
            self.running[cache_key] = self.pool.submit(
                lambda: query(spark, data_dir).toArrow()
            )
        return self.running[cache_key]

    def table(self, name, spark, data_dir):
        return self.start(name, spark, data_dir).result()
