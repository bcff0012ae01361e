-- The layout changes no example.
SELECT * FROM {{assemble_examples}}
