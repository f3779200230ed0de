"""Preparing text corpora for language-model training: near-duplicate joins,
tokenisation, benchmark decontamination, licence scans, main-text extraction,
language identification and sharding.

Every operator takes DataFrames and column names, works on whole texts and
whole tables, and keeps the heavy work in Spark's joins and aggregations.
Operators in pure DataFrame form are ``licences`` and ``hilbert``; the others
run numpy or tokeniser libraries inside Arrow functions. ``queries`` holds one
ready-made job per operator over a folder of corpus tables.
"""
