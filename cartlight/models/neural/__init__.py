"""Distributed joint training of user and product embeddings and a neural network.

Examples are randomly assigned to shards, each with a fixed number of batches. An epoch is a series
of rounds. In each round, a fixed number of shards receive the network and the embeddings they
reference, run mini-batch gradient descent on their own examples, and have their updates merged
(local SGD). More data therefore means more rounds and more steps. Parameters and Adam moments are
stored in a table throughout, so losing an executor only reruns its tasks and an interrupted run
resumes from its last completed epoch.

A run's folder contains ``run.json`` (settings, sizes and the log), ``examples``, ``routes``, the
best and latest checkpoints under ``epochs/<n>``, and the best epoch's ``model``.
"""

__all__ = []
