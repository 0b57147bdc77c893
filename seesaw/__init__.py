"""Basketball game-flow analytics on Spark: will both teams lead by five?"""

__version__ = "0.1.0"
