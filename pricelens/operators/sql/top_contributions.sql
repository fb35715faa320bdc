-- needs: CUBE, _current_basket, _basket_for_ranking, _ranking
SELECT * FROM _ranking
