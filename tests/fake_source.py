"""A scripted stand-in for the network. It notes requests and waits in a file, since it runs in tasks."""

import json
from urllib.parse import parse_qsl, urlsplit

from loadlens.sources.live import Connection

# Made up for the tests; it opens nothing.
ACCESS_KEY = "made-up-key-123"


class FakeSource:
    """``script`` maps ``(region, offset)`` to the status and body of each try; the last one repeats."""

    def __init__(self, folder, script):
        self._log = folder / "traffic.log"
        self._log.touch()
        self._script = script

    def connection(self, **options):
        log, script = self._log, self._script

        def note(event):
            with log.open("a") as file:
                file.write(json.dumps(event) + "\n")

        def transport(url):
            query = dict(parse_qsl(urlsplit(url).query))
            earlier = log.read_text().splitlines().count(json.dumps(query))
            note(query)
            answers = script[query["facets[respondent][]"], int(query["offset"])]
            return answers[min(earlier, len(answers) - 1)]

        defaults = {
            "page_length": 2,
            "parallelism": 1,
            "transport": transport,
            "sleep": note,
        }
        return Connection(
            "https://source.invalid/data/", ACCESS_KEY, **defaults | options
        )

    def _events(self):
        return [json.loads(line) for line in self._log.read_text().splitlines()]

    def queries(self):
        return [event for event in self._events() if isinstance(event, dict)]

    def requests(self):
        return [
            (query["facets[respondent][]"], int(query["offset"]))
            for query in self.queries()
        ]

    def waits(self):
        return [event for event in self._events() if not isinstance(event, dict)]
