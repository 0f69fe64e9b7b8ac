"""clickwise: clickstream analytics and product ranking on Spark.

The package turns a raw e-commerce event log (views, carts, purchases) into
cleaned events, product / category / user features, a time-decayed implicit
feedback matrix, a factor model with a neighbour index, and ranked product
lists for whole tables of serving requests.

Every public function is a lazy ``DataFrame -> DataFrame`` transformation or a
Spark job; nothing on a data path goes through the driver.
"""

__version__ = "0.1.0"
