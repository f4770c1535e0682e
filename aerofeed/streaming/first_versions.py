"""The state that live counts keep for each airport id.

The class is sent to the executors by value, so they need no copy of this
package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FirstVersions(StatefulProcessor):
    """Per airport id, the label of its first version; gives changes of labels."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "partition int, offset long, position int, label string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        new = min((((r.partition, r.offset, r.position), r.label) for r in rows), key=lambda version: version[0])
        known = self.first.get()
        if known is not None and tuple(known[:3]) <= new[0]:
            return
        self.first.update((*new[0], new[1]))
        has_id = key[0] is not None
        if known is not None:
            yield Row(has_id=has_id, label=known[3], change=-1)
        yield Row(has_id=has_id, label=new[1], change=1)

    def close(self) -> None:
        pass
