"""Strength-training log analytics on Spark.

Turns exported set logs of many athletes into weekly summaries, dashboard
trends, coaching prompts, model insights and chat-format training examples.
"""

__version__ = "0.1.0"
