"""Structured Streaming jobs over the ad-click log and free text lines.

Every stateful job keeps its checkpoint and its durable tables under one
state root, and writes each micro-batch's output to a folder named after the
batch id, overwriting it.  A batch replayed after a failure therefore
rewrites exactly the same folders, and readers only look at folders of
earlier batch ids.
"""
