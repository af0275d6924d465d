"""shoplens: ranked reports over a web shop's click logs, buy logs and review corpus.

The library answers four questions with Spark DataFrames, at any scale:

* which non-stop words of a review corpus are most frequent,
* which hours of the day bring the most revenue,
* which items are clicked most in a given calendar month,
* which items turn clicks into buys most often.

Every answer is a composition of small DataFrame-to-DataFrame operators
(``shoplens.operators``) over typed tables or raw log text
(``shoplens.sources``).  ``shoplens.plans`` wires them into reports and
file-to-file jobs, and ``shoplens.streaming`` keeps the same aggregates
current while data arrives.
"""

__version__ = "0.1.0"
