-- block: basket rows to rank (needs: CUBE, _current_basket)
SELECT * FROM _current_basket
