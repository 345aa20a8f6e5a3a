"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables:

* ``licenses`` -- license statements found by ordered signature rules.
* ``secrets`` -- credentials found once per distinct text, kept in a ledger.
* ``language`` -- language of a text from rank-order n-gram profiles.
* ``contamination`` -- benchmark passages inside documents.
* ``quality`` -- a trained quality score from document statistics.
* ``near_duplicates`` -- near-copies of texts by min-max hashing.
* ``similar_vectors`` -- near-copies of embeddings by learned binary codes.
* ``chat`` -- chat formatting with loss masks located by black-box rendering.
* ``mixing`` -- mixing sources to target weights along a curriculum.
* ``repeated_passages`` -- removal of long passages that occur more than once.
* ``spelling`` -- spelling variants of words by an index of variable-length grams.
* ``importance`` -- drawing documents that resemble a target by hashed n-grams.
* ``pieces`` -- texts as ids of a SentencePiece model, and back.
"""
