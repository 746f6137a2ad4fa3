"""Clients for real LLMs, to be wrapped in ``LiveBackend.of``."""

import json
import subprocess
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass

TIMEOUT_SECONDS = 120


@dataclass(frozen=True)
class ChatClient:
    """Client that posts each prompt to a chat-completions endpoint, the API most model servers support.

    A loopback URL targets a server local to each executor. ``json_mode`` asks the server to
    restrict its output to JSON objects, which is useful for labelling.
    """

    url: str
    model: str
    json_mode: bool = False
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, prompt: str) -> str:
        body = {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
        if self.json_mode:
            body["response_format"] = {"type": "json_object"}
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class CommandClient:
    """Client that runs a program installed on the executors, passing the prompt on stdin."""

    command: Sequence[str]
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, prompt: str) -> str:
        return subprocess.check_output(
            self.command, input=prompt, encoding="utf-8", timeout=self.timeout
        )
