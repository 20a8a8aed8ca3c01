"""Operators for preparing the text corpus that language models are trained on."""
