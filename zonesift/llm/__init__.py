"""Jobs that prepare a text corpus for training language models: filtering, deduplication, privacy and packing.

Nothing else in the library depends on this package.
"""

import pickle

from pyspark import cloudpickle


class PickleByValue:
    """Wrapper for broadcasting an object from this package to executors that do not have the package installed.

    Task functions are serialized with the classes they need, but broadcasts pickle classes by reference. This wrapper
    deserializes to the wrapped object.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
