"""Distributed building blocks: skew-resistant joins and ranking, ordered replay and iteration."""
