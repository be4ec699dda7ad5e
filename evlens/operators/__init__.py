"""Column-parameterised DataFrame operators; each returns a lazy DataFrame.

Modules: `cleaning`, `profiling`, `grouping`, `correlation`, `charts`,
`features`, `models`, `versions` and `quality`.
"""
